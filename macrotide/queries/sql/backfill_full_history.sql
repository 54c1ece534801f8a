with batches as (
    select distinct on (economy_id, series_id) economy_id, series_id, cast(requested_at as date) as ingested_at, payload
    from provider_responses
    where request_params.observation_start is null and http_status = 200
      and json_type(if(json_valid(payload), payload, null)) = 'OBJECT'
    order by requested_at desc, response_id desc
), elements as (
    select * exclude (payload), unnest(json_extract(payload, '$.observations[*]')) as element from batches
), texts as (
    select *, element ->> 'date' as date_text, element ->> 'value' as value_text,
           element ->> 'realtime_start' as start_text
    from elements
), records as (
    select economy_id, series_id, ingested_at,
           try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') as date) as observation_date,
           case when regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 and isfinite(try_cast(value_text as double)) then try_cast(value_text as double) end as value,
           try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d$') as date) as realtime_start
    from texts
    union all by name
    select * from fetched_values anti join batches using (economy_id, series_id, ingested_at)
), restaged as (
    select distinct on (economy_id, series_id, observation_date) *
    from records where observation_date is not null
    order by ingested_at desc, realtime_start desc nulls last, value desc nulls last
), dates as (
    select economy_id, series_id, o.observation_date as old_date, n.observation_date as new_date,
           o.observation_date = n.observation_date and o.value is distinct from n.value as changed
    from stage_observations o full join restaged n using (economy_id, series_id, observation_date)
)
select economy_id, series_id, ingested_at, count(old_date) as n_before, count(new_date) as n_after,
       count(*) filter (changed) as n_changed, min(old_date) as first_before, min(new_date) as first_after
from batches left join dates using (economy_id, series_id)
group by all
