select economy_id, series_id, count(*) as n_rows, min(observation_date) as first_date, max(observation_date) as last_date
from all_observations anti join series_catalog using (economy_id, series_id)
group by all
