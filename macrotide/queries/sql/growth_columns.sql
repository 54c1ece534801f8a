with bases as (
    select economy_id, series_id, first(value order by observation_date) as base
    from known_values where year(observation_date) >= 2003 group by all
)
select v.economy_id, v.series_id, v.observation_date, v.value,
       (v.value / nullif(y.value, 0) - 1) * 100 as value_yoy_pct,
       (v.value / nullif(p.value, 0) - 1) * 100 as value_pop_pct,
       v.value / nullif(b.base, 0) * 100 as value_indexed
from known_values v
asof left join known_values y on y.economy_id = v.economy_id and y.series_id = v.series_id
    and y.observation_date <= cast(v.observation_date - interval 12 month as date)
asof left join known_values p on p.economy_id = v.economy_id and p.series_id = v.series_id
    and p.observation_date < v.observation_date
left join bases b on b.economy_id = v.economy_id and b.series_id = v.series_id
