-- Reads scenario_settings in place of rule_settings.
select scenario, economy_id, start_month, exit_month, months, spx_change_pct, worst_drawdown_pct,
       case when exists (select 1 from stance_episodes d
                         where d.economy_id = e.economy_id and d.start_month = e.start_month and d.months = e.months)
                then 'same'
            when exists (select 1 from stance_episodes d
                         where d.economy_id = e.economy_id
                           and d.start_month < e.start_month + to_months(cast(e.months as int))
                           and e.start_month < d.start_month + to_months(cast(d.months as int)))
                then 'shifted'
            else 'new' end as versus_default
from variant_episodes e
where variant > 0
