select economy_id, series_id,
       case when action = 'skip' then 'skipped' when payload is null then 'failed' else 'landed' end as status,
       try_cast(payload ->> 'count' as bigint) as n_observations, sha256(payload) as sha256,
       meta_payload ->> '$.seriess[0].title' as title, meta_payload ->> '$.seriess[0].units' as units
from refresh_plan left join newly_landed using (economy_id, series_id)
where provider = 'statistics' and mode = 'incremental'
