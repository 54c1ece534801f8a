select economy_id, series_id, month, count(*) as n_values, round(avg(value), 9) as mean_value,
       last(value order by observation_date) as last_value, max(observation_date) as last_date
from known_values
group by economy_id, series_id, month
