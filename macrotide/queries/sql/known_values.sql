-- The statistics that currently have a value.
select economy_id, series_id, observation_date, value, ingested_at,
       cast(date_trunc('month', observation_date) as date) as month
from current_values
where provider = 'statistics' and value is not null
