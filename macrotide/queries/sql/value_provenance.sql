with manifests as (
    select economy_id, 'statistics' as provider, series_id, ingested_at, 'archive' as origin, endpoint, retrieved_at,
           sha256, request_params.observation_start as requested_from, request_params is not null as has_request
    from batch_manifests
    union all
    select economy_id, provider, series_id, ingested_at, 'landed', endpoint, retrieved_at, sha256,
           if(provider = 'equities', request_params.start, request_params.observation_start), request_params is not null
    from landed_provenance
)
select economy_id, provider, series_id, observation_date, value, ingested_at, origin,
       has_request is not null as documented, endpoint, retrieved_at, sha256, requested_from,
       case when has_request and provider = 'statistics' then requested_from is null
            when has_request then coalesce(requested_from = '1984-01-01', false) end as full_history
from (select *, if(change = 'kept', 'archive', 'landed') as origin from merge_landed_batches)
left join manifests using (economy_id, provider, series_id, ingested_at, origin)
