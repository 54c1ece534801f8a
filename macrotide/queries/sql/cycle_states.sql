-- The regime's three labels, one row each.
select economy_id, month, unnest(['season', 'phase', 'stance']) as cycle, unnest([season, phase, stance]) as state
from regime
