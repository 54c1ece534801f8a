with verified as (
    select f.economy_id, series_id, ingested_at, n_found
    from batch_files f join audit_landed_files a
      on a.economy_id = f.economy_id and folder = 'statistics/series_id=' || series_id || '/ingested_at=' || ingested_at
    where provider = 'statistics' and file_name = 'response.json.gz' and status = 'ok'
), held as (
    select economy_id, series_id, ingested_at from raw_observations
    union select economy_id, series_id, ingested_at from series_metadata
    union select economy_id, series_id, ingested_at from batch_manifests
), old_counts as (
    select economy_id, series_id, ingested_at, count(*) as n_records,
           count(value) filter (observation_date is not null) as n_values
    from typed_records group by all
), new_counts as (
    select economy_id, series_id, ingested_at, count(value) as n_values
    from read_raw_folder where provider = 'statistics' group by all
)
select economy_id, series_id, ingested_at, 'kept' as change, coalesce(n_records, 0) as n_records,
       coalesce(n_values, 0) as n_values, payload is not null as has_metadata,
       endpoint, retrieved_at, sha256, request_params.observation_start as requested_from
from held anti join verified using (economy_id, series_id, ingested_at)
left join old_counts using (economy_id, series_id, ingested_at)
left join series_metadata using (economy_id, series_id, ingested_at)
left join batch_manifests using (economy_id, series_id, ingested_at)
union all
select economy_id, series_id, ingested_at, if(was_held, 'replaced', 'added'), n_found, coalesce(n_values, 0),
       payload is not null, endpoint, retrieved_at, sha256, request_params.observation_start
from verified left join (select *, true as was_held from held) using (economy_id, series_id, ingested_at)
left join new_counts using (economy_id, series_id, ingested_at)
left join landed_descriptions using (economy_id, series_id, ingested_at)
left join (select * from landed_provenance where provider = 'statistics') using (economy_id, series_id, ingested_at)
