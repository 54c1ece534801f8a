select period_id, economy_id, period_kind, period_label, start_month, end_month
from marked_periods p
where period_kind in ('season', 'phase', 'stance')
  and not exists (select 1 from monthly_levels m
                  where m.economy_id = p.economy_id and month between start_month and end_month)
