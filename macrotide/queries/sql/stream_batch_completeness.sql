select economy_id, folder, response_at, manifest_at,
       case when response is null then 'no_response'
            when manifest is null then 'no_manifest'
            when abs(epoch_us(response_at) - epoch_us(manifest_at)) > 3600e6 then 'late'
            else 'complete' end as status
from folder_pairs
