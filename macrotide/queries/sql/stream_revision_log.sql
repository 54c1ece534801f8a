select economy_id, series_id, observation_date, n.valid_from as revised_at, o.value as old_value, n.value as new_value,
       case when n.value is null then 'blanked' when o.value is null then 'filled' else 'changed' end as kind
from vintage_history n join vintage_history o using (economy_id, series_id, observation_date)
where n.version_no = o.version_no + 1
