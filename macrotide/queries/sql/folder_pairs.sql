-- Each landed folder with its response and its manifest.
with files as (
    select *, regexp_extract(file_path, '(?s)^(.*)/([^/]*)$', 1) as folder,
           regexp_extract(file_path, '(?s)^(.*)/([^/]*)$', 2) as name
    from landed_files
)
select economy_id, folder, r.file_text as response, m.file_text as manifest,
       r.modified_at as response_at, m.modified_at as manifest_at
from (select * from files where name = 'response.json.gz') r
full join (select * from files where name = 'manifest.json') m using (economy_id, folder)
