select unnest([date '2026-03-31', date '2026-07-02']) as as_of
