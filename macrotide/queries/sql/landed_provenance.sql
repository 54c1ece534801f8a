-- The complete landed manifests, with their retrieval time in UTC.
select * replace (
    make_timestamp(epoch_us(try_cast(
        retrieved_at || if(regexp_matches(retrieved_at, ':.*(Z|[+-][\d:]+)$'), '', 'Z') as timestamptz))) as retrieved_at)
from landed_manifests
where is_complete
