with declines as (
    select *, cast(date_trunc('month', peak_date) as date) as peak_month,
           cast(date_trunc('month', trough_date) as date) as trough_month
    from market_declines where series_id = 'GSPC'
), covered as (
    select d.economy_id, peak_date, count(month) as n_months, count(*) filter (stance = 'reduce') as n_defensive
    from declines d left join regime r on r.economy_id = d.economy_id and month between peak_month and trough_month
    group by all
), met as (
    select d.economy_id, peak_date, list(e order by start_month) as found
    from declines d join stance_episodes e
      on e.economy_id = d.economy_id and start_month <= trough_month
     and start_month + to_months(cast(months as int)) > peak_month
    group by all
)
select economy_id, peak_date, trough_date, drawdown_pct, n_months, n_defensive, coalesce(len(found), 0) as n_episodes,
       found[1].start_month as entry_month, found[-1].exit_month as exit_month,
       date_diff('month', peak_month, entry_month) as entry_lag,
       date_diff('month', trough_month, exit_month) as exit_lag,
       (found[1].spx_in / peak_value - 1) * 100 as entry_vs_peak_pct,
       (found[-1].spx_out / trough_value - 1) * 100 as exit_vs_trough_pct
from declines join covered using (economy_id, peak_date) left join met using (economy_id, peak_date)
