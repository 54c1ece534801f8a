with troughs as (
    select economy_id, peak_date, cast(date_trunc('month', trough_date) as date) as trough_month
    from market_declines where series_id = 'GSPC'
)
select distinct on (t.economy_id, peak_date) t.*, month as spread_peak_month, baa as spread_peak,
       cast(date_diff('month', trough_month, month) as int) as offset_months, abs(offset_months) <= 3 as within_three
from troughs t
left join monthly_levels l
    on l.economy_id = t.economy_id and baa is not null and abs(date_diff('month', trough_month, month)) <= 12
order by baa desc, month
