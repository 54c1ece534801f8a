-- The files in the raw folder once the day's responses have landed.
select economy_id, file_path, file_text from landed_files
union all
select economy_id, 'statistics/series_id=' || series_id || '/ingested_at=2026-07-02/response.json.gz', payload
from newly_landed
