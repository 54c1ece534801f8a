with proposals as (
    select economy_id, 'statistics' as provider, series_id, ingest, list_name as origin,
           null as symbol, null as price_source, list_name, list_pos
    from series_entries where list_name in ('series', 'context')
    union all
    select economy_id, 'statistics', unnest(inputs), ingest, 'derived:' || series_id, null, null, list_name, list_pos
    from series_entries where list_name = 'derived'
    union all
    select economy_id, 'equities', series_id, ingest, 'equities', symbol, coalesce(price_source, 'default'),
           list_name, list_pos
    from series_entries where list_name = 'equities'
)
select distinct on (economy_id, provider, series_id) * exclude (list_name, list_pos)
from proposals
where series_id is not null and ingest in ('daily', 'weekly', 'monthly')
order by list_position(['daily', 'weekly', 'monthly'], ingest),
         list_position(['series', 'derived', 'context'], list_name), list_pos
