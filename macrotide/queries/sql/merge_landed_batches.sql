with target as (
    select economy_id, 'statistics' as provider, series_id, observation_date, value, ingested_at from stage_observations
    union all
    select economy_id, 'equities', series_id, observation_date, value, ingested_at from stage_prices
), applied as (
    select economy_id, provider, series_id, observation_date, s.value, s.ingested_at,
           case when t.ingested_at is null then 'inserted'
                when s.value is distinct from t.value then 'revised'
                else 'confirmed' end as change
    from stream_raw_folder s left join target t using (economy_id, provider, series_id, observation_date)
    where t.ingested_at is null or s.ingested_at >= t.ingested_at
)
select * from applied
union all
select *, 'kept' from target anti join applied using (economy_id, provider, series_id, observation_date)
