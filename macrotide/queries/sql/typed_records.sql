-- Every archived record beside its fields as they are read.
select economy_id, series_id, ingested_at, obs_date, obs_value,
       realtime_start as start_text, realtime_end as end_text,
       try_cast(regexp_extract(obs_date, '^\d{4}-\d\d-\d\d$') as date) as observation_date,
       case when regexp_full_match(obs_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             and isfinite(try_cast(obs_value as double)) then try_cast(obs_value as double) end as value,
       try_cast(regexp_extract(realtime_start, '^\d{4}-\d\d-\d\d$') as date) as realtime_start,
       try_cast(regexp_extract(realtime_end, '^\d{4}-\d\d-\d\d$') as date) as realtime_end
from raw_observations
