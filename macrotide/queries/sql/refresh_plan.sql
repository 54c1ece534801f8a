with targets as (
    select t.*, exists (
               select 1 from landed_files f
               where f.economy_id = t.economy_id
                 and starts_with(f.file_path, if(t.provider = 'equities', 'equities/symbol=', 'statistics/series_id=')
                                              || t.series_id || '/ingested_at=2026-07-02/')
           ) as already_landed
    from fetch_targets t
), modes as (
    select *, unnest(['incremental', 'overwrite', 'full']) as mode from targets
)
select economy_id, provider, series_id, mode, ingest, already_landed,
       if(already_landed and mode = 'incremental', 'skip', 'fetch') as action,
       case when mode <> 'full' then date '2024-07-02' when provider = 'equities' then date '1984-01-01' end as window_start
from modes
