-- The settings to run the rules with: every usable scenario, and the defaults as variant 0.
select row_number() over (order by scenario) as variant, scenario, season_window, season_gate, phase_window,
       phase_confirm, vulnerability_min, breakdown_min, recovery_min, memory_months, require_t1, spread_source
from scenarios
where season_window >= 1 and phase_window >= 1 and memory_months >= 1
union all
select 0, null, 6, 0.25, 6, 2, 2, 2, 2, 24, false, 'mean_7day'
