-- The days on which all six tenors have a value.
with days as (
    select economy_id, observation_date, map(list(series_id), list(value)) as yields
    from known_values
    where series_id in ('DFF', 'DGS3MO', 'DGS2', 'DGS5', 'DGS10', 'DGS30')
    group by economy_id, observation_date
)
select economy_id, observation_date, yields['DFF'] as ff, yields['DGS3MO'] as m3, yields['DGS2'] as y2,
       yields['DGS5'] as y5, yields['DGS10'] as y10, yields['DGS30'] as y30
from days
where cardinality(yields) = 6
