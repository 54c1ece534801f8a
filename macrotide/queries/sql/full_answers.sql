-- The latest usable answer to each series' requests for its whole history.
select distinct on (economy_id, series_id) * from full_requests
where http_status = 200 and json_type(if(json_valid(payload), payload, null)) = 'OBJECT'
order by requested_at desc, response_id desc
