-- Each key whose compared rows differ, and for an update the columns that do.
with row_keys as (
    select day, economy_id, table_name, row_key,
           case when min(side) > 0 then 'inserted' when max(side) < 0 then 'deleted' else 'updated' end as change
    from compared_rows semi join unmatched_rows using (day, economy_id, table_name, row_key)
    group by all
), changed_cells as (
    select day, economy_id, table_name, row_key, cell
    from (select *, unnest(cells) as cell from unmatched_rows)
    group by all having sum(surplus) <> 0
)
select day, economy_id, table_name, row_key, change,
       if(change = 'updated', coalesce(string_agg(distinct cell.name, ',' order by cell.name), ''), null)
       as changed_columns
from row_keys left join changed_cells using (day, economy_id, table_name, row_key)
group by day, economy_id, table_name, row_key, change
