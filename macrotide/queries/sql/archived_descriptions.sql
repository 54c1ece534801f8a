-- The metadata documents in the archive.
select * from series_metadata
