select economy_id, list_name, list_pos, series_id, column_name, bad_value
from (select *, unnest(['list_name', 'pillar', 'freq', 'ingest']) as column_name,
             unnest([list_name, pillar, freq, ingest]) as bad_value
      from series_entries)
where not case column_name
    when 'list_name' then bad_value in ('series', 'derived', 'context', 'equities')
    when 'pillar' then bad_value in ('growth', 'inflation', 'financial', 'credit', 'dollar', '')
    when 'freq' then bad_value in ('D', 'W', 'M', 'Q')
    else bad_value in ('daily', 'weekly', 'monthly') end
