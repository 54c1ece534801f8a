select economy_id, series_id, observation_date, value from known_values
union all
select * from derived_series
