select e.economy_id, e.start_month, e.months, e.spx_change_pct,
       array_to_string(list_where(['T1', 'T2', 'T3', 'T4'], [f_t1, f_t2, f_t3, f_t4]), '+') as entry_flags,
       (select cast(min(date_diff('month', p.exit_month, e.start_month)) as int) from stance_episodes p
        where p.economy_id = e.economy_id and p.start_month < e.start_month) as months_since_exit,
       exists (select 1 from marked_periods b join regime m using (economy_id)
               where b.economy_id = e.economy_id and b.period_kind = 'bust'
                 and m.month between b.start_month and b.end_month
                 and date_diff('month', e.start_month, m.month) between 0 and e.months - 1) as in_bust
from stance_episodes e join regime r on r.economy_id = e.economy_id and r.month = e.start_month
