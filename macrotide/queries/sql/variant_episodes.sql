-- Each variant's defensive episodes.
with months as (
    select variant, scenario, economy_id, month, stance, spx,
           min(month) filter (stance <> 'reduce') over (
               partition by variant, economy_id order by month desc) as exit_month
    from labelled_months
), runs as (
    select variant, scenario, economy_id, min(month) as start_month, exit_month, count(*) as months,
           first(spx order by month) as spx_in, min(spx) as lowest
    from months where stance = 'reduce'
    group by variant, scenario, economy_id, exit_month
)
select r.* exclude (lowest), x.spx as spx_out, (x.spx / nullif(spx_in, 0) - 1) * 100 as spx_change_pct,
       (least(lowest, x.spx) / nullif(spx_in, 0) - 1) * 100 as worst_drawdown_pct, r.exit_month is null as is_open
from runs r left join months x on (x.variant, x.economy_id) = (r.variant, r.economy_id) and x.month = r.exit_month
