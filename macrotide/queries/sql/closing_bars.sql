-- Bars with a finite close, on the exchange's calendar.
select economy_id, series_id, ingested_at, bar_time, close_price,
       cast(bar_time + to_minutes(coalesce(utc_offset_minutes, 0)) as date) as observation_date,
       printf('%.6f', close_price) as close_text
from price_bars
where isfinite(close_price)
