-- Each variant's months with their stance, from folding the transition rules over the months in order.
with histories as (
    select variant, economy_id, list(month order by month) as months,
           list([if(n_s >= vulnerability_min, 'nochase', 'normal'), if(trigger_reduce, 'reduce', null),
                 if(n_h >= recovery_min, 'restore', 'reduce'), if(n_t > 0, 'restore', null)] order by month) as choices
    from flag_values
    group by variant, economy_id
), walks as (
    select variant, economy_id, unnest(months) as month,
           unnest(list_reduce(choices, lambda path, choice: list_append(path,
               case path[-1] when 'reduce' then choice[3]
                             when 'restore' then coalesce(choice[2], choice[4], choice[1])
                             else coalesce(choice[2], choice[1]) end), cast([] as text[]))) as stance
    from histories
)
select * from flag_values join walks using (variant, economy_id, month)
