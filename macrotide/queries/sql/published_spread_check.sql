with gaps as (
    select economy_id, observation_date, round(abs(p.value - (y.value - f.value)), 9) as gap
    from known_values p
    join known_values y using (economy_id, observation_date)
    join known_values f using (economy_id, observation_date)
    where p.series_id = 'T10YFF' and y.series_id = 'DGS10' and f.series_id = 'DFF'
)
select economy_id, count(*) as n_days, count(*) filter (gap = 0) as n_equal, n_equal / n_days as equal_share,
       max(gap) as max_gap, first(observation_date order by gap desc, observation_date) filter (gap > 0) as worst_date
from gaps
group by economy_id
