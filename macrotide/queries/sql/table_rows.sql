-- A row for each row of the thirteen tables. Only those of the marts have a key and a document.
select * from mart_rows
union all select economy_id, 'stage_observations', null, null from stage_observations
union all select economy_id, 'stage_prices', null, null from stage_prices
union all select economy_id, 'stage_metadata', null, null from stage_metadata
union all select economy_id, 'derived_series', null, null from derived_series
union all select economy_id, 'all_observations', null, null from all_observations
union all select economy_id, 'monthly_panel', null, null from monthly_panel
