-- The formula of each derived series, and whether it only adds and subtracts ids.
select distinct on (economy_id, series_id) economy_id, series_id, formula,
       coalesce(regexp_full_match(formula, '[A-Za-z0-9_]+( [+-] [A-Za-z0-9_]+)*'), false) as is_valid
from series_entries
where list_name = 'derived'
order by list_pos
