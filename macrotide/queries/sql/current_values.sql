-- The current view of both providers, from which the marts are built.
select economy_id, 'statistics' as provider, series_id, observation_date, value, ingested_at from stage_observations
union all
select economy_id, 'equities', series_id, observation_date, value, ingested_at from stage_prices
