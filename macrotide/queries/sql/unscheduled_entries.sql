select economy_id, list_name, list_pos, series_id, ingest
from series_entries
where list_name in ('series', 'derived', 'context', 'equities')
  and coalesce(ingest, '') not in ('daily', 'weekly', 'monthly')
