-- The metadata documents in the raw folder.
select economy_id, series_id, ingested_at, file_text as payload
from batch_files
where provider = 'statistics' and file_name = 'series_meta.json.gz'
