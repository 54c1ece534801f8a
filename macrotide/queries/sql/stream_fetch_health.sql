select time_bucket(interval 10 minute, requested_at) as window_start, count(*) as n_requests,
       count(*) filter (attempt > 1) as n_retries, count(*) filter (http_status = 200) as n_ok,
       count(*) filter (http_status // 100 = 4) as n_rejected, count(*) filter (http_status >= 500) as n_server_errors,
       count(*) - count(http_status) as n_unanswered
from (select distinct on (response_id) * from provider_responses)
group by window_start
