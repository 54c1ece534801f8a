with listed as (
    select * from series_entries where list_name in ('series', 'derived', 'context')
), named_inputs as (
    select economy_id, unnest(inputs) as series_id, title_display, ingest, list_pos
    from listed where list_name = 'derived'
), components as (
    select distinct on (economy_id, series_id) *
    from named_inputs anti join listed using (economy_id, series_id)
    where series_id is not null
    order by list_pos
)
select economy_id, series_id, nullif(title_display, '') as title_display, nullif(pillar, '') as pillar,
       nullif(freq, '') as freq, nullif(ingest, '') as ingest, list_name as role,
       cast(list_name = 'derived' as int) as is_derived,
       nullif(array_to_string(inputs, '|'), '') as derived_from, nullif(origin, '') as origin
from listed
union all
select economy_id, series_id, concat('Component of ', title_display), null, null, nullif(ingest, ''),
       'component', 0, null, null
from components
