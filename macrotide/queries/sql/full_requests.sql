-- The logged requests for a whole history.
select *, cast(requested_at as date) as ingested_at
from provider_responses where request_params.observation_start is null
