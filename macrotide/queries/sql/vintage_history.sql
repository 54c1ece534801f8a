with versions as (
    select economy_id, series_id, observation_date, cast(row_number() over starts as int) as version_no, value,
           ingested_at as valid_from, lead(ingested_at) over starts - 1 as valid_to
    from fetch_changes
    where is_new or is_revised
    window starts as (partition by economy_id, series_id, observation_date order by ingested_at)
)
select v.*, count(*) as n_fetches
from versions v join fetched_values f using (economy_id, series_id, observation_date)
where f.ingested_at between valid_from and coalesce(valid_to, f.ingested_at)
group by all
