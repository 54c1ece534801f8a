with cells as (
    select list_name, entry_key, accepted,
           if(field = 'key', entry_key, nullif(if(json_valid(entry_json), entry_json, null) ->> field, '')) as cell
    from rule_entries join (values
        ('seasons', 'key', ['spring', 'summer', 'autumn', 'winter']),
        ('phases', 'key', ['riskon', 'leverage', 'riskoff', 'repair']),
        ('stances', 'key', ['normal', 'nochase', 'reduce', 'restore']),
        ('flags', 'stage', ['vulnerability', 'breakdown', 'recovery']),
        ('indicators', 'monitor_group', ['core_five', 'added']),
        ('indicators', 'score_rule', ['le', 'ge', 'band'])) lists (list_name, field, accepted) using (list_name)
), offences as (
    select economy_id, 'series_unique' as test_name, 'series_dimension' as table_name, series_id as item,
           count(*) as n_copies
    from series_dimension group by all having count(*) > 1
    union all by name
    select economy_id, 'pillar_accepted' as test_name, 'series_dimension' as table_name, series_id as item,
           pillar as detail
    from series_dimension where pillar not in ('growth', 'inflation', 'financial', 'credit', 'dollar')
    union all by name
    select economy_id, 'facts_known_series' as test_name, 'observation_facts' as table_name, series_id as item,
           observation_date as item_date, value
    from all_observations anti join series_dimension using (economy_id, series_id)
    union all by name
    select economy_id, 'no_future' as test_name, 'observation_facts' as table_name, series_id as item,
           max_date as item_date
    from check_future_observations
    union all by name
    select economy_id, 'labels_known' as test_name, 'regime' as table_name, month as item_date,
           string_agg(state, ',' order by list_position(['season', 'phase', 'stance'], cycle)) as detail
    from cycle_states anti join rule_entries on list_name = cycle || 's' and entry_key = state
    where state is not null group by all
    union all by name
    select economy_id, 'grain' as test_name, table_name, item, item_date, count(*) as n_copies
    from (select economy_id, 'observation_facts' as table_name, series_id as item, observation_date as item_date
          from all_observations
          union all select economy_id, 'regime', null, month from regime
          union all select economy_id, 'indicator_monitor', indicator, month from indicator_monitor
          union all select economy_id, 'stance_episodes', null, start_month from stance_episodes)
    group by all having count(*) > 1
    union all by name
    select economy_id, 'month_spine' as test_name, 'regime' as table_name, month as item_date
    from (select economy_id, cast(unnest(generate_series(min(month), max(month), interval 1 month)) as date) as month
          from regime group by economy_id) anti join regime using (economy_id, month)
    union all by name
    select economy_id, 'restore_order' as test_name, 'regime' as table_name, month as item_date,
           previous_stance as detail
    from stance_walk where stance = 'restore' and coalesce(previous_stance, 'none') not in ('reduce', 'restore')
    union all by name
    select economy_id, 'cap_above_line' as test_name, 'monitor_caps' as table_name, indicator as item, cap as value,
           range_key as detail
    from monitor_caps where cap < max_ref
    union all by name
    select 'rule_accepted' as test_name, list_name as table_name, entry_key as item, cell as detail
    from cells where not list_contains(accepted, cell)
)
select economy_id, test_name, table_name, item, item_date, n_copies, value, detail from offences
