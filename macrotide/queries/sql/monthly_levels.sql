with horizons as (
    select economy_id, max(observation_date) as horizon
    from current_values
    where provider = 'equities' or series_id in ('DFF', 'DGS10', 'BAA10Y')
    group by economy_id
), calendar as (
    select economy_id, cast(unnest(generate_series(date '1985-01-01', horizon, interval 1 month)) as date) as month
    from horizons
), summaries as (
    select economy_id, series_id as name,
           cast(month + to_months(cast(series_id = 'DRTSCILM' as int)) as date) as month,
           if(series_id in ('DRTSCILM', 'FEDTARMDLR'), last_value, mean_value) as value
    from monthly_resample
    union all
    select economy_id, 'business-day rate', month, round(avg(value), 9)
    from known_values semi join (select * from known_values where series_id = 'DGS10') using (economy_id, observation_date)
    where series_id = 'DFF'
    group by all
    union all
    select economy_id, 'share index', cast(date_trunc('month', observation_date) as date), arg_max(value, observation_date)
    from current_values
    where provider = 'equities' and series_id = 'GSPC'
    group by all
), wanted as (
    select *, unnest(['DFF', 'business-day rate', 'DGS2', 'DGS10', 'BAA10Y', 'share index', 'ICSA', 'DTWEXBGS',
                      'SAHMREALTIME', 'USREC', 'DRTSCILM', 'FEDTARMDLR']) as name
    from calendar
), in_force as (
    select w.*, case when s.month < date '1985-01-01' then null
                     when name in ('DRTSCILM', 'FEDTARMDLR') then value
                     when date_diff('month', s.month, w.month) <= if(name in ('SAHMREALTIME', 'USREC'), 2, 0) then value
                end as value
    from wanted w asof left join summaries s using (economy_id, name, month)
), months as (
    select economy_id, month, map(list(name), list(value)) as level from in_force group by economy_id, month
)
select economy_id, month, level['DFF'] as ff, level['business-day rate'] as ff_bd, level['DGS2'] as y2,
       level['DGS10'] as y10, level['BAA10Y'] as baa, level['share index'] as spx, level['ICSA'] as claims,
       level['DTWEXBGS'] as usd, level['SAHMREALTIME'] as sahm, level['USREC'] as rec,
       level['DRTSCILM'] as sloos, level['FEDTARMDLR'] as lr_ff
from months
