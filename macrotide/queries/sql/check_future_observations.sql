select economy_id, series_id, max(observation_date) as max_date,
       count(*) filter (observation_date > date '2026-07-02') as n_future
from all_observations
group by economy_id, series_id
having n_future > 0
