with ranged as (
    select *, max(month) over (partition by economy_id) as latest from indicator_monitor
), copies as (
    select *, unnest(['all', 'since2000', 'last10y']) as range_key,
           unnest([year(month) >= 1987, year(month) >= 2000, date_diff('month', month, latest) < 120]) as in_range
    from ranged
), lists as (
    select economy_id, range_key, indicator, list(value) as readings, median(value) as med,
           string_split(coalesce(any_value(ref_lines), '0'), '|') as pieces
    from copies where clip = 1 and in_range
    group by economy_id, range_key, indicator
)
select economy_id, range_key, indicator, med, list_median([abs(reading - med) for reading in readings]) as mad,
       list_max(readings) as observed_max,
       list_max([if(isfinite(try_cast(piece as double)), try_cast(piece as double), 0) for piece in pieces]) as max_ref,
       greatest(max_ref, round(med + 6 * mad, 9)) as cap, observed_max > cap as is_clipped
from lists
