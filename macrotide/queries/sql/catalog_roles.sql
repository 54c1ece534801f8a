select economy_id, role, count(*) as n_rows from series_catalog group by economy_id, role
