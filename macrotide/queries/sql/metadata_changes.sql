with pairs as (
    select n.economy_id, n.series_id, n.ingested_at, o.ingested_at as previous_ingested_at,
           unnest(['title', 'units', 'frequency_short', 'seasonal_adjustment_short']) as field,
           unnest([o.title, o.units, o.frequency_short, o.seasonal_adjustment_short]) as old_value,
           unnest([n.title, n.units, n.frequency_short, n.seasonal_adjustment_short]) as new_value
    from description_history n
    asof join description_history o
        on o.economy_id = n.economy_id and o.series_id = n.series_id and o.ingested_at < n.ingested_at
)
select * from pairs where old_value is distinct from (new_value)
