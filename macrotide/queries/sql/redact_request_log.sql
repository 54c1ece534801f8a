select distinct response_id, economy_id, series_id, requested_at, http_status,
       {'series_id': r.request_params.series_id, 'file_type': r.request_params.file_type,
        'observation_start': r.request_params.observation_start} as request_params,
       if(r.request_params.api_key <> '', replace(error_text, r.request_params.api_key, '***'), error_text) as error_text
from provider_responses r
