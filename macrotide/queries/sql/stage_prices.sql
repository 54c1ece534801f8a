select distinct on (economy_id, series_id, observation_date)
       economy_id, series_id, observation_date, cast(close_text as double) as value, ingested_at
from closing_bars
order by ingested_at desc, bar_time desc, close_price desc
