with past as (
    select distinct on (economy_id, series_id, observation_date) *
    from fetched_values where ingested_at <= date '2026-03-31'
    order by ingested_at desc
)
select economy_id, series_id, observation_date, p.ingested_at, p.value as value_then, n.value as value_now,
       p.value is distinct from n.value as was_revised
from past p join stage_observations n using (economy_id, series_id, observation_date)
