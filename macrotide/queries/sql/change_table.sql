with latest as (
    select distinct on (economy_id, series_id)
           economy_id, series_id, observation_date as latest_date, value as latest_value
    from known_values where observation_date <= date '2026-07-02'
    order by observation_date desc
)
select economy_id, series_id, latest_date, latest_value,
       latest_value - arg_max(value, observation_date) filter (observation_date <= latest_date - interval 1 month) as change_1m,
       latest_value - arg_max(value, observation_date) filter (observation_date <= latest_date - interval 3 month) as change_3m,
       latest_value - arg_max(value, observation_date) filter (observation_date <= latest_date - interval 1 year) as change_1y
from latest join known_values using (economy_id, series_id)
group by economy_id, series_id, latest_date, latest_value
