-- Each variant's season and phase.
with variants as (
    select *, unnest((select list(s) from rule_settings s), recursive := true) from monthly_panel
), moves as (
    select v.* replace (
               round(v.y10 - if(spread_source = 'business_day', v.ff_bd, v.ff), 9) as spr,
               round(v.ff - r.ff, 9) as d6_ff, round(v.y10 - r.y10, 9) as d6_10,
               round((v.spx / nullif(m.spx, 0) - 1) * 100, 9) as eq6, round((v.baa - m.baa) * 100, 9) as dsp6)
    from variants v
    left join monthly_levels r on r.economy_id = v.economy_id and r.month = v.month - to_months(season_window)
    left join monthly_levels m on m.economy_id = v.economy_id and m.month = v.month - to_months(phase_window)
), readings as (
    select *, (d6_ff + d6_10) / 2 as lvl, d6_10 - d6_ff as slp,
           if(abs(d6_ff) < season_gate and abs(d6_10) < season_gate, null,
              ['autumn', 'winter', 'summer', 'spring'][1 + 2 * cast(lvl >= 0 as int) + cast(slp >= 0 as int)]) as season_reading,
           ['repair', 'riskoff', 'riskon', 'leverage'][1 + 2 * cast(eq6 > 0 as int) + cast(dsp6 >= 0 as int)] as reading
    from moves
), seasons as (
    select variant, economy_id, month, season_reading as season from readings where season_reading is not null
), phases as (
    select variant, economy_id, month, reading as phase
    from readings
    where reading is not null
    qualify count(distinct reading) over (
        partition by variant, economy_id order by month rows greatest(phase_confirm - 1, 0) preceding) = 1
)
select *, season is not null and season_reading is null as season_carried
from readings
asof left join seasons using (variant, economy_id, month)
asof left join phases using (variant, economy_id, month)
