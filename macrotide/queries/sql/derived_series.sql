with terms (name, series_id, weight) as (
    values ('NET_LIQUIDITY', 'WALCL', 1), ('NET_LIQUIDITY', 'RRPONTSYD', -1), ('NET_LIQUIDITY', 'WTREGEN', -1),
           ('WORLD_DOLLAR', 'BOGMBASE', 1), ('WORLD_DOLLAR', 'WMTSECL1', 1)
), days as (
    select distinct economy_id, observation_date from known_values semi join terms using (series_id)
), wanted as (
    select *, unnest((select list(terms) from terms), recursive := true) from days
)
select economy_id, name as series_id, observation_date, sum(weight * value) as value
from wanted asof left join known_values using (economy_id, series_id, observation_date)
group by economy_id, name, observation_date
having count(known_values.value) = count(*)
