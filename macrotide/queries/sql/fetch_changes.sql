-- Each fetched value beside the previous one of its date.
select *, lag(value) over fetches as old_value, row_number() over fetches = 1 as is_new,
       row_number() over fetches > 1 and (lag(value) over fetches) is distinct from (value) as is_revised
from fetched_values
window fetches as (partition by economy_id, series_id, observation_date order by ingested_at)
