-- The responses that the incremental run lands.
select distinct on (economy_id, series_id) economy_id, series_id, payload, meta_payload
from provider_responses
semi join (select * from refresh_plan where provider = 'statistics' and mode = 'incremental' and action = 'fetch')
    using (economy_id, series_id)
where cast(requested_at as date) = date '2026-07-02' and http_status = 200
  and request_params.observation_start is not null
  and json_type(if(json_valid(payload), payload, null)) = 'OBJECT'
  and json_type(if(json_valid(meta_payload), meta_payload, null)) = 'OBJECT'
order by requested_at desc, response_id desc
