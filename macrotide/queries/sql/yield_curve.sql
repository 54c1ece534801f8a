with targets as (
    select economy_id, max(observation_date) as latest, unnest([0, 6, 12]) as months_back
    from complete_days group by economy_id
)
select t.economy_id, if(months_back = 0, 'now', 'm' || months_back) as snapshot, months_back,
       observation_date as snapshot_date,
       unnest(cast([0, 0.25, 2, 5, 10, 30] as double[])) as tenor_years,
       unnest(['FF', '3M', '2Y', '5Y', '10Y', '30Y']) as tenor_label,
       unnest([true, false, false, false, false, false]) as is_policy_rate,
       unnest([ff, m3, y2, y5, y10, y30]) as yield
from targets t
asof join complete_days d on d.economy_id = t.economy_id
    and d.observation_date <= cast(latest - to_months(months_back) as date)
