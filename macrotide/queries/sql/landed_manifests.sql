with manifests as (
    select *, if(json_valid(file_text), file_text, null) as manifest,
           manifest ->> 'observation_start' as start_text, manifest ->> 'observation_end' as end_text
    from batch_files where file_name = 'manifest.json'
)
select economy_id, provider, series_id, ingested_at,
       coalesce(json_type(manifest) = 'OBJECT', false) as is_complete,
       try_cast(manifest ->> 'n_observations' as bigint) as n_observations,
       try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d$') as date) as observation_start,
       try_cast(regexp_extract(end_text, '^\d{4}-\d\d-\d\d$') as date) as observation_end,
       manifest ->> 'endpoint' as endpoint,
       manifest ->> 'retrieved_at' as retrieved_at, manifest ->> 'sha256' as sha256, manifest ->> 'symbol' as symbol,
       manifest ->> 'title' as title, manifest ->> 'units' as units, manifest ->> 'frequency_short' as frequency_short,
       manifest ->> 'seasonal_adjustment_short' as seasonal_adjustment_short, manifest ->> 'last_updated' as last_updated,
       case when json_type(manifest, 'request_params') = 'OBJECT' then {
           'series_id': manifest ->> '$.request_params.series_id',
           'file_type': manifest ->> '$.request_params.file_type',
           'observation_start': manifest ->> '$.request_params.observation_start',
           'symbol': manifest ->> '$.request_params.symbol',
           'start': manifest ->> '$.request_params.start'} end as request_params
from manifests
