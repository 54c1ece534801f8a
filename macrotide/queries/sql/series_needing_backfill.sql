with stuck as (
    select economy_id, series_id, count(*) as n_batches, arg_max(observation_start, ingested_at) as provider_start
    from batch_manifests
    group by economy_id, series_id
    having count(request_params.observation_start) = count(*)
), staged as (
    select economy_id, series_id, min(observation_date) as first_staged from stage_observations group by all
)
select *, cast(if(first_staged < provider_start, 0, date_diff('month', provider_start, first_staged)) as int) as months_missing
from stuck left join staged using (economy_id, series_id)
