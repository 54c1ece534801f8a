-- Reads scenario_settings in place of rule_settings.
with defensive as (
    select scenario, economy_id, month from labelled_months where stance = 'reduce'
), runs as (
    select scenario, economy_id, count(*) filter (stance = 'reduce') as months_defensive
    from labelled_months where variant > 0 group by all
), periods as (
    select r.*, p.period_kind,
           exists (select 1 from defensive d
                   where d.scenario = r.scenario and d.economy_id = r.economy_id
                     and d.month between p.start_month and p.end_month) as hit
    from runs r left join marked_periods p using (economy_id)
)
select scenario, economy_id,
       (select count(*) from variant_episodes e where e.scenario = p.scenario and e.economy_id = p.economy_id) as episodes,
       months_defensive,
       count(*) filter (period_kind = 'bust') as n_busts, count(*) filter (period_kind = 'bust' and hit) as busts_caught,
       count(*) filter (period_kind = 'shock') as n_shocks, count(*) filter (period_kind = 'shock' and hit) as shocks_fired
from periods p
group by scenario, economy_id, months_defensive
