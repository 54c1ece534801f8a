with rules as (
    select *, unnest(['after_fetch', 'validity_reversed']) as rule,
           unnest([observation_date > ingested_at, realtime_end < realtime_start]) as broken
    from typed_records where observation_date is not null
)
select economy_id, series_id, ingested_at, observation_date, rule, count(*) as n_rows
from rules
where broken
group by all
