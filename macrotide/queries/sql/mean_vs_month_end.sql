with month_ends as (
    select economy_id, month, any_value(last_value) filter (series_id = 'DFF') as ff_end,
           any_value(last_value) filter (series_id = 'DGS10') as y10_end
    from monthly_resample group by economy_id, month
), moves as (
    select economy_id, month, round(abs(ff - ff_end), 9) as ff_gap, round(abs(y10 - y10_end), 9) as y10_gap,
           round(ff_end - lag(ff_end, 6) over months, 9) as short_move,
           round(y10_end - lag(y10_end, 6) over months, 9) as long_move
    from monthly_levels left join month_ends using (economy_id, month)
    window months as (partition by economy_id order by month)
), readings as (
    select economy_id, month,
           if(short_move + long_move >= 0, if(long_move >= short_move, 'spring', 'summer'),
              if(long_move < short_move, 'autumn', 'winter')) as other_season
    from moves
    where short_move + long_move is not null and greatest(abs(short_move), abs(long_move)) >= 0.25
)
select economy_id, count(*) as n_months, median(ff_gap) as ff_median_gap, max(ff_gap) as ff_max_gap,
       median(y10_gap) as y10_median_gap, count(*) filter (ff_gap >= 0.25) as n_ff_steps,
       count(*) filter (season is distinct from (other_season)) as n_season_changed
from moves join rate_seasons using (economy_id, month) asof left join readings using (economy_id, month)
group by economy_id
