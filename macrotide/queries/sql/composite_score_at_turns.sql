with moments as (
    select economy_id, peak_date, unnest(['before_peak', 'peak', 'trough', 'after_trough']) as moment,
           cast(date_trunc('month', unnest(
               [peak_date - interval 6 month, peak_date, trough_date, trough_date + interval 6 month])) as date) as month
    from market_declines where series_id = 'GSPC'
)
select economy_id, peak_date, moment, month, cast(count(score) as int) as n_scores,
       cast(if(count(score) = 5, sum(score), null) as int) as composite
from moments
left join (select * from indicator_monitor where indicator in ('ff12', 'spr', 'y1012', 'baa12', 'usd12'))
    using (economy_id, month)
group by economy_id, peak_date, moment, month
