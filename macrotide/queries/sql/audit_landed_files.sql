with parsed as (
    select *, if(json_valid(manifest), manifest, null) as claims,
           json_extract(if(json_valid(response), response, null), '$.observations') as records,
           sha256(response) as actual_sha256, try_cast(claims ->> 'n_observations' as bigint) as n_declared,
           if(json_type(records) = 'ARRAY', cast(json_array_length(records) as bigint), null) as n_found
    from folder_pairs
)
select economy_id, folder,
       case when response is null then 'no_response'
            when manifest is null then 'no_manifest'
            when json_type(claims) is distinct from 'OBJECT' then 'bad_manifest'
            when actual_sha256 is distinct from (claims ->> 'sha256') then 'digest_mismatch'
            when n_declared = n_found then 'ok'
            else 'count_mismatch' end as status,
       actual_sha256, n_declared, n_found
from parsed
