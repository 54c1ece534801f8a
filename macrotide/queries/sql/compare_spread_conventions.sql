with spreads as (
    select economy_id, mean_value as baseline, unnest(['mean_7day', 'business_day']) as convention,
           unnest([round(y10 - ff, 9), round(y10 - ff_bd, 9)]) as spread
    from monthly_levels join monthly_resample using (economy_id, month)
    where series_id = 'T10YFF'
)
select economy_id, convention, count(*) as n_months, median(round(abs(spread - baseline), 9)) as median_gap,
       max(round(abs(spread - baseline), 9)) as max_gap, count(*) filter ((spread < 0) <> (baseline < 0)) as n_disagree
from spreads
where spread is not null
group by economy_id, convention
