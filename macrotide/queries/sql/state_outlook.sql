with recursive chances as (
    select economy_id, cycle, from_state as state, to_state,
           n / sum(n) over (partition by economy_id, cycle, from_state) as chance
    from state_transitions
), latest as (
    select distinct on (economy_id, cycle) * from cycle_states order by month desc
), steps as (
    select economy_id, cycle, 0 as months_ahead, state, cast(1 as double) as probability
    from latest where state is not null
    union all
    select economy_id, cycle, months_ahead + 1, coalesce(to_state, state), sum(probability * coalesce(chance, 1))
    from steps left join chances using (economy_id, cycle, state)
    where months_ahead < 60
    group by all
), wanted as (
    select distinct economy_id, cycle, months_ahead,
           unnest(case cycle when 'season' then ['spring', 'summer', 'autumn', 'winter']
                             when 'phase' then ['riskon', 'leverage', 'riskoff', 'repair']
                             else ['normal', 'nochase', 'reduce', 'restore'] end) as state
    from steps where months_ahead in (1, 6, 12, 60)
)
select economy_id, cycle, months_ahead, state, coalesce(probability, 0) as probability
from wanted left join steps using (economy_id, cycle, months_ahead, state)
