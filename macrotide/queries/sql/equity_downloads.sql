-- What the equities ingest returns, but for the digest, which depends on the document's spacing.
with closes as (
    select distinct on (economy_id, series_id, ingested_at, observation_date) *
    from closing_bars
    order by bar_time desc, close_price desc
), lists as (
    select economy_id, series_id, ingested_at, count(*) as n,
           min(observation_date) as observation_start, max(observation_date) as observation_end,
           list({'date': cast(observation_date as text), 'value': close_text} order by observation_date) as records
    from closes group by all
)
select economy_id, series_id, ingested_at, symbol, if(n is null, 'failed', 'landed') as status,
       coalesce(n, 0) as n_observations, observation_start, observation_end, coalesce(records, []) as observations
from (select distinct economy_id, series_id, ingested_at from price_bars)
left join lists using (economy_id, series_id, ingested_at)
left join (select * from fetch_targets where provider = 'equities') using (economy_id, series_id)
