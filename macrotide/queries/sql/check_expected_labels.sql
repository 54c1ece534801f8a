select period_id, economy_id, month, period_kind, period_label as expected, state as actual
from marked_periods join cycle_states using (economy_id)
where cycle = period_kind and month between start_month and end_month and state is distinct from (period_label)
