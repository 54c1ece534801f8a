-- Reads scenario_settings in place of rule_settings.
with compared as (
    select s.scenario, economy_id, unnest(['season', 'phase', 'stance']) as cycle,
           unnest([s.season is distinct from d.season, s.phase is distinct from d.phase, s.stance <> d.stance]) as changed
    from labelled_months s join regime d using (economy_id, month)
    where s.variant > 0
), shares as (
    select *, avg(cast(changed as int)) over (partition by scenario, cycle, economy_id) as share from compared
)
select scenario, cycle, count(*) as n_months, count(*) filter (changed) as n_changed,
       count(distinct economy_id) filter (changed) as n_economies_changed, max(share) as max_changed_share
from shares
group by scenario, cycle
