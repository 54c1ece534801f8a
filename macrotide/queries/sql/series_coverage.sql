select economy_id, provider, series_id, count(value) > 0 as ok, count(value) as n_values,
       min(observation_date) as first_date, max(observation_date) as last_date,
       cast(date '2026-07-02' - last_date as int) as days_since_last
from fetch_targets
left join (select * from current_values where value is not null and observation_date <= date '2026-07-02')
    using (economy_id, provider, series_id)
group by economy_id, provider, series_id
