with fields as (
    select economy_id, series_id, ingested_at,
           unnest(['obs_date', 'obs_value', 'realtime_start', 'realtime_end']) as column_name,
           unnest([obs_date, obs_value, start_text, end_text]) as text,
           unnest([observation_date is null, value is null, realtime_start is null, realtime_end is null]) as unread
    from typed_records
)
select economy_id, series_id, column_name,
       case when text is null then 'null'
            when text = '.' and column_name = 'obs_value' then 'missing_marker'
            else 'unreadable' end as problem,
       count(*) as n_rows, min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from fields
where unread
group by all
