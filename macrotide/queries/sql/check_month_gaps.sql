with covered as (
    select economy_id, series_id, month,
           date_diff('month', month, lead(month) over (partition by economy_id, series_id order by month)) - 1 as gap
    from monthly_resample
    semi join (select * from series_entries where freq in ('D', 'W', 'M')) using (economy_id, series_id)
)
select economy_id, series_id, min(month) as first_month, max(month) as last_month, cast(count(*) as int) as n_months,
       cast(date_diff('month', first_month, last_month) + 1 as int) as n_expected, cast(max(gap) as int) as longest_gap
from covered
group by economy_id, series_id
having n_months < n_expected
