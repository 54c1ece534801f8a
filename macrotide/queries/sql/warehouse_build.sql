select 'stage_observations' as table_name, count(*) as n_rows, count(distinct economy_id) as n_economies
from stage_observations
union all select 'stage_prices', count(*), count(distinct economy_id) from stage_prices
union all select 'stage_metadata', count(*), count(distinct economy_id) from stage_metadata
union all select 'derived_series', count(*), count(distinct economy_id) from derived_series
union all select 'all_observations', count(*), count(distinct economy_id) from all_observations
union all select 'monthly_panel', count(*), count(distinct economy_id) from monthly_panel
union all select 'series_dimension', count(*), count(distinct economy_id) from series_dimension
union all select 'observation_facts', count(*), count(distinct economy_id) from observation_facts
union all select 'regime', count(*), count(distinct economy_id) from regime
union all select 'yield_curve', count(*), count(distinct economy_id) from yield_curve
union all select 'indicator_monitor', count(*), count(distinct economy_id) from indicator_monitor
union all select 'monitor_caps', count(*), count(distinct economy_id) from monitor_caps
union all select 'stance_episodes', count(*), count(distinct economy_id) from stance_episodes
