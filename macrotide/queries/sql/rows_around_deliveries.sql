-- The mart rows before and after each delivery. An economy after a delivery is built as an economy of its own.
with deliveries as (
    select day, lead(day) over (order by day) as next_day
    from (select date '0001-01-01' as day union select cast(modified_at as date) from main.landed_files)
), landed_files as (
    select t.* replace ({'id': economy_id, 'day': day} as economy_id)
    from main.landed_files t join deliveries on cast(modified_at as date) <= day
), raw_observations as (
    select t.* replace ({'id': economy_id, 'day': day} as economy_id) from main.raw_observations t, deliveries
), price_bars as (
    select t.* replace ({'id': economy_id, 'day': day} as economy_id) from main.price_bars t, deliveries
), series_metadata as (
    select t.* replace ({'id': economy_id, 'day': day} as economy_id) from main.series_metadata t, deliveries
), series_entries as (
    select t.* replace ({'id': economy_id, 'day': day} as economy_id) from main.series_entries t, deliveries
), sides as (
    select next_day as day, unnest([deliveries.day, next_day]) as built_through, unnest([-1, 1]) as side
    from deliveries where next_day is not null
)
select day, t.economy_id.id as economy_id, table_name, row_key, document, side
from {merged_mart_rows} t join sides on t.economy_id.day = built_through
