with features as (
    select *, round(y10 - ff, 9) as spr, round(y2 - ff, 9) as y2ff, round(ff - lr_ff, 9) as ffgap,
           round(ff - lag(ff, 6) over months, 9) as d6_ff,
           round(y10 - lag(y10, 6) over months, 9) as d6_10,
           round((spx / nullif(lag(spx, 6) over months, 0) - 1) * 100, 9) as eq6,
           round((baa - lag(baa, 6) over months) * 100, 9) as dsp6,
           round(claims - lag(claims, 3) over months, 9) as claims3,
           round(ff - lag(ff, 12) over months, 9) as ff12,
           round(y10 - lag(y10, 12) over months, 9) as y1012,
           round(baa - lag(baa, 12) over months, 9) as baa12,
           round((usd / nullif(lag(usd, 12) over months, 0) - 1) * 100, 9) as usd12,
           lag(ff, 3) over months as ff_3m_ago, lag(y10, 3) over months as y10_3m_ago,
           list(spx) over (months range interval 9 month preceding) as closes
    from monthly_levels
    window months as (partition by economy_id order by month)
)
select * exclude (closes), if(list_count(closes) = 10, round(list_avg(closes), 9), null) as sma10,
       round((spx / nullif(sma10, 0) - 1) * 100, 9) as spxgap
from features
