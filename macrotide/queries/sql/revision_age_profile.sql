select cast(date_diff('month', observation_date, ingested_at) as int) as age_months,
       count(*) as n_refetched, count(*) filter (is_revised) as n_revised, avg(cast(is_revised as int)) as revised_share,
       count(distinct (economy_id, series_id)) filter (is_revised) as n_series_revised,
       age_months > 24 as beyond_window
from fetch_changes
where not is_new
group by age_months
