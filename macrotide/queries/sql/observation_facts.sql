select o.*,
       exists (select 1 from known_values r
               where r.economy_id = o.economy_id and r.series_id = 'USREC' and r.value = 1
                 and r.observation_date = date_trunc('month', o.observation_date)) as is_recession,
       year(o.observation_date) >= 2003 as in_display_window
from all_observations o
