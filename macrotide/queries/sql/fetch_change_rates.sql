select economy_id, series_id, count(distinct ingested_at) as n_batches,
       count(distinct ingested_at) - count(distinct ingested_at) filter (is_new or is_revised) as n_idle_batches,
       count(*) as n_records, count(*) filter (is_new) as n_new, count(*) filter (is_revised) as n_revised,
       max(ingested_at) filter (is_new or is_revised) as last_change_at
from fetch_changes
group by economy_id, series_id
