with entries as (
    select entry_key, if(json_valid(entry_json), entry_json, null) as entry
    from rule_entries where list_name = 'indicators'
), texts as (
    select *, entry ->> 'score_t1' as t1, entry ->> 'score_t2' as t2,
           entry ->> 'flag_threshold' as threshold, entry ->> 'first_month' as month_text
    from entries
)
select entry_key as key,
       if(json_type(entry, 'monitor_group') in ('OBJECT', 'ARRAY'), null, nullif(entry ->> 'monitor_group', '')) as monitor_group,
       if(json_type(entry, 'title') in ('OBJECT', 'ARRAY'), null, nullif(entry ->> 'title', '')) as title,
       if(json_type(entry, 'unit') in ('OBJECT', 'ARRAY'), null, nullif(entry ->> 'unit', '')) as unit,
       if(json_type(entry, 'score_rule') in ('OBJECT', 'ARRAY'), null, nullif(entry ->> 'score_rule', '')) as score_rule,
       case when regexp_full_match(t1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             and isfinite(try_cast(t1 as double)) then try_cast(t1 as double) end as score_t1,
       case when regexp_full_match(t2, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             and isfinite(try_cast(t2 as double)) then try_cast(t2 as double) end as score_t2,
       if(json_type(entry, 'flag_key') in ('OBJECT', 'ARRAY'), null, nullif(entry ->> 'flag_key', '')) as flag_key,
       if(json_type(entry, 'flag_rule') in ('OBJECT', 'ARRAY'), null, nullif(entry ->> 'flag_rule', '')) as flag_rule,
       case when regexp_full_match(threshold, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             and isfinite(try_cast(threshold as double)) then try_cast(threshold as double) end as flag_threshold,
       if(json_type(entry, 'ref_lines') in ('OBJECT', 'ARRAY'), null, nullif(entry ->> 'ref_lines', '')) as ref_lines,
       try_cast(regexp_extract(month_text, '^\d{4}-\d\d-\d\d$') as date) as first_month,
       if((entry -> 'clip') = 'true', 1, 0) as clip
from texts
