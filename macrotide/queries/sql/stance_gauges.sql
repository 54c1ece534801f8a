with latest as (
    select distinct on (economy_id) economy_id, month, stance, previous_stance, f_t1, n_s, n_t, n_h,
           [f_s1, f_s2, f_s3, f_s4, f_t1, f_t2, f_t3, f_t4, f_h1, f_h2, f_h3] as states,
           [spr, ffgap, sloos, null, null, y2ff, sahm - 0.5, spxgap, null, claims3, spxgap] as distances
    from signal_flags join stance_walk using (economy_id, month) join monthly_panel using (economy_id, month)
    order by month desc
), gauges as (
    select *, unnest(['S1', 'S2', 'S3', 'S4', 'T1', 'T2', 'T3', 'T4', 'H1', 'H2', 'H3']) as flag,
           unnest(states) as flag_on, round(unnest(distances), 9) as distance
    from latest
), flipped as (
    select *, if(flag_on, -1, 1) as step, n_s + if(flag like 'S_', step, 0) as s,
           n_t + if(flag like 'T_', step, 0) as t, n_h + if(flag like 'H_', step, 0) as h,
           exists (select 1 from signal_flags e where e.economy_id = g.economy_id and e.n_s >= 2
                   and date_diff('month', e.month, g.month) between 1 and 23) as was_vulnerable
    from gauges g
), labels as (
    select entry_key as flag, nullif(if(json_valid(entry_json), entry_json, null) ->> 'label', '') as label
    from rule_entries where list_name = 'flags'
)
select economy_id, flag, month, label, flag_on, distance, stance,
       case when previous_stance = 'reduce' then if(h >= 2, 'restore', 'reduce')
            when t >= 2 and (s >= 2 or was_vulnerable) then 'reduce'
            when previous_stance = 'restore' and t > 0 then 'restore'
            else if(s >= 2, 'nochase', 'normal') end as stance_if_flipped,
       stance_if_flipped <> stance as decisive
from flipped left join labels using (flag)
