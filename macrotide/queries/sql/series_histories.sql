-- What the checks for missing history, coverage and withdrawn dates find for each statistics target.
select economy_id, series_id, n_batches is not null as stuck, months_missing, n_values, first_date, last_date,
       coalesce(n_withdrawn, 0) as n_withdrawn
from series_coverage left join series_needing_backfill using (economy_id, series_id)
left join (select economy_id, series_id, count(*) as n_withdrawn from withdrawn_observations group by all)
    using (economy_id, series_id)
where provider = 'statistics'
