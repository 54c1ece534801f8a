-- The metadata documents of the archive, and in their place those that have landed.
select * from series_metadata anti join landed_descriptions using (economy_id, series_id, ingested_at)
union all by name
select * from landed_descriptions
