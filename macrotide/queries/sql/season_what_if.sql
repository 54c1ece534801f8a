with latest as (
    select distinct on (economy_id) economy_id, month, season, ff, y10, ff_3m_ago, y10_3m_ago
    from regime order by month desc
), grid as (
    select *, unnest([-50, -25, 0, 25, 50]) as y10_move_bp
    from (select *, unnest([-50, -25, 0, 25, 50]) as ff_move_bp from latest)
    where ff + y10 + ff_3m_ago + y10_3m_ago is not null
)
select economy_id, month, ff_move_bp, y10_move_bp,
       round(ff + ff_move_bp / 100 - ff_3m_ago, 9) as d6_ff, round(y10 + y10_move_bp / 100 - y10_3m_ago, 9) as d6_10,
       case when abs(d6_ff) < 0.25 and abs(d6_10) < 0.25 then season
            when d6_ff + d6_10 >= 0 then if(d6_10 >= d6_ff, 'spring', 'summer')
            else if(d6_10 < d6_ff, 'autumn', 'winter') end as next_season,
       next_season is distinct from (season) as changes
from grid
