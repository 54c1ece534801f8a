with starts as (
    select economy_id, month as start_month from regime
    qualify rec = 1 and lag(rec) over (partition by economy_id order by month) = 0
), flags as (
    select economy_id, month, unnest(['S1', 'S2', 'S3', 'S4', 'T1', 'T2', 'T3', 'T4']) as flag_key,
           unnest([f_s1, f_s2, f_s3, f_s4, f_t1, f_t2, f_t3, f_t4]) as is_on
    from regime
), warnings as (
    select flag_key, economy_id, month, start_month, date_diff('month', month, start_month) as lead
    from flags join starts using (economy_id)
    where is_on and lead between -3 and 24
), hits as (
    select flag_key, max(lead) as lead from warnings group by flag_key, economy_id, start_month
)
select flag_key, (select count(*) from starts) as n_starts,
       (select count(*) from hits h where h.flag_key = k.flag_key) as n_hit,
       (select median(lead) from hits h where h.flag_key = k.flag_key) as median_lead,
       (select count(*) from flags f where f.flag_key = k.flag_key and is_on) as n_months_on,
       (select count(*) from flags f anti join warnings using (flag_key, economy_id, month)
        where f.flag_key = k.flag_key and is_on) as n_months_false
from (select unnest(['S1', 'S2', 'S3', 'S4', 'T1', 'T2', 'T3', 'T4']) as flag_key) k
