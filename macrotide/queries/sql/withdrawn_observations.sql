with newest as (
    select distinct on (economy_id, series_id)
           economy_id, series_id, ingested_at as checked_at, request_params.observation_start as start_text,
           try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d$') as date) as window_start
    from batch_manifests order by ingested_at desc
)
select economy_id, series_id, observation_date, value, ingested_at as last_seen_at, checked_at
from known_values join newest using (economy_id, series_id)
where ingested_at < checked_at and (window_start is null or observation_date >= window_start)
