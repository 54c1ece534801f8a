select economy_id, provider, series_id, observation_date,
       first(value order by ingested_at desc, value desc nulls last) as value,
       max(ingested_at) as ingested_at, count(distinct ingested_at) as n_batches
from read_raw_folder
group by economy_id, provider, series_id, observation_date
