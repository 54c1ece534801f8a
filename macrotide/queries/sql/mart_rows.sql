-- The rows of all seven marts in one shape. A row's document has all its columns, with the economy blanked out.
select economy_id, 'series_dimension' as table_name, series_id as row_key,
       to_json(struct_update(t, economy_id := 0)) as document
from series_dimension t
union all select economy_id, 'observation_facts', concat_ws('|', series_id, observation_date),
                 to_json(struct_update(t, economy_id := 0)) from observation_facts t
union all select economy_id, 'regime', concat(month), to_json(struct_update(t, economy_id := 0)) from regime t
union all select economy_id, 'yield_curve', concat_ws('|', snapshot, tenor_label),
                 to_json(struct_update(t, economy_id := 0)) from yield_curve t
union all select economy_id, 'indicator_monitor', concat_ws('|', month, indicator),
                 to_json(struct_update(t, economy_id := 0)) from indicator_monitor t
union all select economy_id, 'monitor_caps', concat_ws('|', range_key, indicator),
                 to_json(struct_update(t, economy_id := 0)) from monitor_caps t
union all select economy_id, 'stance_episodes', concat(start_month),
                 to_json(struct_update(t, economy_id := 0)) from stance_episodes t
