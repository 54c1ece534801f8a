with month_ends as (
    select economy_id, cast(date_trunc('month', observation_date) as date) as month,
           max(observation_date) as observation_date, cast(count(*) as int) as n_complete_days
    from complete_days group by 1, 2
), curves as (
    select economy_id, month, observation_date as snapshot_date, n_complete_days, ff, m3, y2, y5, y10, y30,
           y10 - ff as slope,
           month - to_months(cast(row_number() over (partition by economy_id, y10 < ff order by month) as int)) as island
    from month_ends join complete_days using (economy_id, observation_date)
)
select * exclude (island),
       cast(if(slope < 0, row_number() over (partition by economy_id, slope < 0, island order by month), 0) as int)
           as months_inverted
from curves
