select economy_id, series_id, units, count(*) as n_rows,
       min(observation_date) as first_date, max(observation_date) as last_date
from known_values
asof join (select * from description_history where units is not null) using (economy_id, series_id, ingested_at)
group by economy_id, series_id, units
qualify count(*) over (partition by economy_id, series_id) > 1
