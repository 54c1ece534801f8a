-- Reads merge_landed_batches in place of current_values.
-- Reads merged_descriptions in place of archived_descriptions.
select * from mart_rows
