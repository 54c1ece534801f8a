-- The settings to run the rules with: only the defaults, as variant 0.
select 0 as variant, null as scenario, 6 as season_window, 0.25 as season_gate, 6 as phase_window, 2 as phase_confirm,
       2 as vulnerability_min, 2 as breakdown_min, 2 as recovery_min, 24 as memory_months,
       false as require_t1, 'mean_7day' as spread_source
