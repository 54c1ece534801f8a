with labels as (
    select list_name, entry_key, nullif(if(json_valid(entry_json), entry_json, null) ->> 'label', '') as label
    from rule_entries
), latest as (
    select distinct on (economy_id) * from regime order by month desc
), earlier as (
    select economy_id, max(r.month) as month, arg_max(r.stance, r.month) as stance
    from regime r join latest l using (economy_id)
    where r.stance <> l.stance
    group by economy_id
)
select economy_id, l.month,
       season, (select label from labels where list_name = 'seasons' and entry_key = season) as season_label,
       phase, (select label from labels where list_name = 'phases' and entry_key = phase) as phase_label,
       l.stance, (select label from labels where list_name = 'stances' and entry_key = l.stance) as stance_label,
       coalesce(cast(e.month + interval 1 month as date), date '1985-01-01') as stance_since, e.stance as previous_stance,
       coalesce(array_to_string(list_where(
           ['S1', 'S2', 'S3', 'S4', 'T1', 'T2', 'T3', 'T4', 'H1', 'H2', 'H3'],
           [f_s1, f_s2 is true, f_s3 is true, f_s4, f_t1, f_t2, f_t3, f_t4, f_h1, f_h2, f_h3]), ','), '') as flags_on
from latest l left join earlier e using (economy_id)
