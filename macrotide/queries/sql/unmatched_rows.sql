-- The compared rows that one side has more often than the other, with numbers rounded to six decimals.
with differing as (
    select day, economy_id, table_name, row_key, document, sum(side) as more from compared_rows group by all
), rounded as (
    select *, [{'name': name, 'text': if(json_type(document -> name) = 'DOUBLE',
                                         concat('=', nullif(round(try_cast(document ->> name as double), 6), 0)),
                                         document ->> name)} for name in json_keys(document)] as cells
    from differing where more <> 0
)
select day, economy_id, table_name, row_key, cells, cast(sum(more) as bigint) as surplus
from rounded group by all having surplus <> 0
