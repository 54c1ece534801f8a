-- The warehouse as of each day. Economies are independent, so an economy on a day is built as an economy of its own.
with raw_observations as (
    select t.* replace ({'id': economy_id, 'day': as_of} as economy_id)
    from main.raw_observations t join snapshot_days on ingested_at <= as_of
), price_bars as (
    select t.* replace ({'id': economy_id, 'day': as_of} as economy_id)
    from main.price_bars t join snapshot_days on ingested_at <= as_of
), series_metadata as (
    select t.* replace ({'id': economy_id, 'day': as_of} as economy_id)
    from main.series_metadata t join snapshot_days on ingested_at <= as_of
), series_entries as (
    select t.* replace ({'id': economy_id, 'day': as_of} as economy_id) from main.series_entries t, snapshot_days
)
select t.economy_id.day as as_of, t.economy_id.id as economy_id, table_name, row_key, document from {table_rows} t
