with pairs as (
    select economy_id, cycle, a.state as from_state, b.state as to_state, count(*) as n,
           if(cycle = 'season', 'spring summer autumn winter spring', 'riskon leverage riskoff repair riskon') as circle
    from cycle_states a join cycle_states b using (economy_id, cycle)
    where b.month = a.month + interval 1 month and a.state is not null and b.state is not null
    group by all
)
select economy_id, cycle, from_state, to_state,
       case when from_state = to_state then 'stay'
            when cycle = 'stance' then 'switch'
            when contains(circle, from_state || ' ' || to_state) then 'forward'
            when contains(circle, to_state || ' ' || from_state) then 'backward'
            else 'diagonal' end as direction, n
from pairs
