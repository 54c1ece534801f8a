-- The winning record of each date in each fetch.
select distinct on (economy_id, series_id, observation_date, ingested_at)
       economy_id, series_id, observation_date, value, realtime_start, realtime_end, ingested_at
from typed_records
where observation_date is not null
order by realtime_start desc nulls last, value desc nulls last, realtime_end desc nulls last
