-- Reads landed_descriptions in place of archived_descriptions.
select * from stage_metadata
