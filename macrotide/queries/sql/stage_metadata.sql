select distinct on (economy_id, series_id) *
from description_history
order by ingested_at desc
