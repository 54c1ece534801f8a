select distinct on (economy_id, series_id, observation_date) *
from fetched_values
order by ingested_at desc
