select economy_id, series_id, ingested_at, obs_date, count(*) as n_rows,
       count(distinct [obs_value]) as n_values, n_values > 1 as is_conflict
from raw_observations
where obs_date is not null
group by economy_id, series_id, ingested_at, obs_date
having count(*) > 1
