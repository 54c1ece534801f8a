with islands as (
    select *, row_number() over (partition by economy_id, cycle order by month)
              - row_number() over (partition by economy_id, cycle, state order by month) as island
    from cycle_states
), runs as (
    select economy_id, cycle, min(month) as start_month, state, max(month) as end_month, count(*) as months
    from islands where state is not null
    group by economy_id, cycle, state, island
)
select r.economy_id, r.cycle, start_month, r.state, p.state as previous_state, end_month, months
from runs r
left join cycle_states p on p.economy_id = r.economy_id and p.cycle = r.cycle and p.month = start_month - interval 1 month
