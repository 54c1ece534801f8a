select economy_id, series_id, title_display, coalesce(title, series_id) as title_provider, units, units_short,
       coalesce(frequency_short, freq) as frequency_short, seasonal_adjustment_short,
       pillar, role, is_derived, derived_from, origin, observation_start, observation_end, last_updated
from series_catalog left join stage_metadata using (economy_id, series_id)
