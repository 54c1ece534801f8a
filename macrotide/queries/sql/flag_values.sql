-- Each variant's flags, their counts and the trigger.
with flags as (
    select *, (spr < 0) is true as f_s1, ff > lr_ff as f_s2, sloos > 0 as f_s3, (phase = 'leverage') is true as f_s4,
           (phase = 'riskoff') is true as f_t1, (y2ff < 0) is true as f_t2, (sahm >= 0.5) is true as f_t3,
           (spx < sma10) is true as f_t4,
           (phase = 'repair') is true as f_h1, (claims3 < 0) is true as f_h2, (spx > sma10) is true as f_h3,
           cast(list_sum([f_s1, f_s2, f_s3, f_s4]) as int) as n_s,
           cast(list_sum([f_t1, f_t2, f_t3, f_t4]) as int) as n_t,
           cast(list_sum([f_h1, f_h2, f_h3]) as int) as n_h
    from cycle_labels
)
select *, max(n_s) over (partition by variant, economy_id order by month rows memory_months - 1 preceding) as s24,
       n_t >= breakdown_min and s24 >= vulnerability_min and f_t1 >= require_t1 as trigger_reduce
from flags
