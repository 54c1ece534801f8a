with readings as (
    unpivot (select *, map(['S1', 'S2', 'S3', 'S4', 'T1', 'T2', 'T3', 'T4', 'H1', 'H2', 'H3'],
                           [f_s1, f_s2, f_s3, f_s4, f_t1, f_t2, f_t3, f_t4, f_h1, f_h2, f_h3]) as flags from regime)
    on ff12, spr, y1012, baa12, usd12, y2ff, ffgap, sloos, sahm, claims, spxgap, baa
    into name indicator value reading
)
select economy_id, month, indicator, monitor_group, title, unit, reading / if(unit = 'k', 1000, 1) as value,
       case when score_rule is null or score_rule not in ('le', 'ge', 'band') then null
            when if(score_rule = 'le', reading <= score_t1, reading >= score_t1) then 2
            when score_rule = 'band' and reading >= score_t2 then 0
            else -2 end as score,
       flag_key, flags[flag_key] as flag_on, score_t1, score_t2, flag_threshold, ref_lines, clip, true as in_display_window
from readings join rule_tables on key = indicator
where month >= coalesce(first_month, month)
