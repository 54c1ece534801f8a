with economies as (
    select economy_id from raw_observations
    union select economy_id from price_bars
    union select economy_id from series_entries
), offences as (
    select economy_id, 'series_unique' as test_name, 1 as n
    from series_dimension group by economy_id, series_id having count(*) > 1
    union all
    select economy_id, 'pillar_accepted', 1
    from series_dimension where pillar not in ('growth', 'inflation', 'financial', 'credit', 'dollar')
    union all
    select economy_id, 'facts_known_series', n_rows from check_orphan_series
    union all
    select economy_id, 'no_future', 1 from check_future_observations
    union all
    select economy_id, 'labels_known', count(distinct month)
    from cycle_states anti join rule_entries on list_name = cycle || 's' and entry_key = state
    where state is not null group by economy_id
    union all
    select economy_id, 'grain', 1 from all_observations group by economy_id, series_id, observation_date having count(*) > 1
    union all
    select economy_id, 'grain', 1 from regime group by economy_id, month having count(*) > 1
    union all
    select economy_id, 'grain', 1 from indicator_monitor group by economy_id, month, indicator having count(*) > 1
    union all
    select economy_id, 'grain', 1 from stance_episodes group by economy_id, start_month having count(*) > 1
    union all
    select economy_id, 'month_spine', date_diff('month', min(month), max(month)) + 1 - count(distinct month)
    from regime group by economy_id
    union all
    select economy_id, 'restore_order', 1
    from stance_walk where stance = 'restore' and coalesce(previous_stance, 'none') not in ('reduce', 'restore')
    union all
    select economy_id, 'cap_above_line', 1 from monitor_caps where cap < max_ref
), tests as (
    select economy_id, unnest(['series_unique', 'pillar_accepted', 'facts_known_series', 'no_future', 'labels_known',
                               'grain', 'month_spine', 'restore_order', 'cap_above_line']) as test_name
    from economies
)
select economy_id, test_name, cast(coalesce(sum(n), 0) as bigint) as n_failures, n_failures = 0 as passed
from tests left join offences using (economy_id, test_name)
group by economy_id, test_name
