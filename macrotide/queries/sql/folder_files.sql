-- The files in the raw folder.
select economy_id, file_path, file_text from landed_files
