-- One description per series and ingestion date.
with documents as (
    select *, json_extract(if(json_valid(payload), payload, null), '$.seriess[*]') as elements
    from archived_descriptions
), elements as (
    select economy_id, series_id as requested_id, ingested_at,
           unnest(elements) as element, generate_subscripts(elements, 1) as place
    from documents
), fields as (
    select economy_id, requested_id, place, ingested_at,
           element ->> 'id' as series_id, element ->> 'title' as title,
           element ->> 'units' as units, element ->> 'units_short' as units_short,
           element ->> 'frequency' as frequency, element ->> 'frequency_short' as frequency_short,
           element ->> 'seasonal_adjustment' as seasonal_adjustment,
           element ->> 'seasonal_adjustment_short' as seasonal_adjustment_short,
           element ->> 'observation_start' as start_text, element ->> 'observation_end' as end_text,
           element ->> 'last_updated' as last_updated
    from elements
)
select distinct on (economy_id, series_id, ingested_at)
       economy_id, series_id, title, units, units_short, frequency, frequency_short,
       seasonal_adjustment, seasonal_adjustment_short,
       try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d$') as date) as observation_start,
       try_cast(regexp_extract(end_text, '^\d{4}-\d\d-\d\d$') as date) as observation_end,
       last_updated, ingested_at
from fields
where series_id is not null
order by requested_id, place
