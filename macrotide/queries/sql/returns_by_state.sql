with horizons as (
    select economy_id, month, spx, unnest([1, 6, 12]) as horizon_months from regime
), returns as (
    select h.*, (later.spx / h.spx - 1) * 100 as pct
    from horizons h
    join regime later on later.economy_id = h.economy_id and later.month = h.month + to_months(horizon_months)
    where h.spx <> 0 and later.spx is not null
)
select cycle, state, horizon_months, count(*) as n, avg(pct) as mean_pct, median(pct) as median_pct,
       min(pct) as worst_pct, avg(cast(pct < 0 as int)) as loss_share
from returns join cycle_states using (economy_id, month)
where state is not null
group by cycle, state, horizon_months
