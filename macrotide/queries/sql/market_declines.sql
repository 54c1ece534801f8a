with prices as (
    select * from stage_prices where value > 0
), highs as (
    select economy_id, series_id, observation_date as peak_date, value as peak_value from prices
    qualify value >= max(value) over (partition by economy_id, series_id order by observation_date)
), spells as (
    select *, lead(peak_date) over (partition by economy_id, series_id order by peak_date) as recovery_date from highs
)
select economy_id, series_id, peak_date, first(observation_date order by value, observation_date) as trough_date,
       recovery_date, peak_value, min(value) as trough_value,
       round((trough_value / peak_value - 1) * 100, 9) as drawdown_pct,
       cast(recovery_date - peak_date as int) as days_to_recover
from spells join prices using (economy_id, series_id)
where observation_date > peak_date and observation_date < coalesce(recovery_date, date 'infinity')
group by economy_id, series_id, peak_date, recovery_date, peak_value
having drawdown_pct <= -10
