-- The landed files that lie in a batch folder with a proper id and a real date.
with paths as (
    select *, regexp_extract(file_path,
                             '(?s)^(?:statistics/series_id|equities/symbol)=([^/]+)/ingested_at=(\d{4}-\d\d-\d\d)/([^/]*)$',
                             ['id', 'day', 'name']) as path
    from landed_files
)
select economy_id, split_part(file_path, '/', 1) as provider, path.id as series_id,
       try_cast(path.day as date) as ingested_at, path.name as file_name, file_text
from paths
where ingested_at is not null
