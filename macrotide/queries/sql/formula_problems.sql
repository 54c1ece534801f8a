select economy_id, series_id, 'invalid_formula' as problem, formula as detail
from configured_formulas where not is_valid
union
select economy_id, name, 'no_data', series_id
from formula_terms anti join known_values using (economy_id, series_id)
