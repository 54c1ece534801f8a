with days as (
    select distinct economy_id, name, observation_date from formula_terms join known_values using (economy_id, series_id)
), wanted as (
    select * from days join formula_terms using (economy_id, name)
)
select economy_id, name as series_id, observation_date, round(sum(weight * value), 9) as value
from wanted asof left join known_values using (economy_id, series_id, observation_date)
group by economy_id, name, observation_date
having count(known_values.value) = count(*)
