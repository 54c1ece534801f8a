with responses as (
    select economy_id, string_split(file_path, '/') as parts, if(json_valid(file_text), file_text, null) as document
    from folder_files
    where regexp_full_match(file_path,
        '(statistics/series_id|equities/symbol)=[^/]+/ingested_at=\d{4}-\d\d-\d\d/response\.json\.gz')
), elements as (
    select economy_id, parts, unnest(json_extract(document, '$.observations[*]')) as element from responses
), texts as (
    select *, element ->> 'date' as date_text, element ->> 'value' as value_text,
           element ->> 'realtime_start' as start_text, element ->> 'realtime_end' as end_text
    from elements
), typed as (
    select economy_id, parts[1] as provider, substr(parts[2], strpos(parts[2], '=') + 1) as series_id,
           try_cast(right(parts[3], 10) as date) as ingested_at,
           try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') as date) as observation_date,
           case when regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 and isfinite(try_cast(value_text as double)) then try_cast(value_text as double) end as value,
           try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d$') as date) as realtime_start,
           try_cast(regexp_extract(end_text, '^\d{4}-\d\d-\d\d$') as date) as realtime_end
    from texts
)
select * from typed where ingested_at is not null and observation_date is not null
