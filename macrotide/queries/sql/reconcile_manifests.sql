with batches as (
    select economy_id, series_id, ingested_at, any_value(n_observations) as n_declared,
           count(r.economy_id) as n_rows, count(distinct obs_date) as n_dates, count(sha256) > 0 as documented
    from raw_observations r full join batch_manifests m using (economy_id, series_id, ingested_at)
    group by all
)
select * exclude (documented),
       if(documented, coalesce(['short', 'ok', 'surplus'][2 + sign(n_rows - n_declared)], 'no_count'), 'no_manifest') as status
from batches
