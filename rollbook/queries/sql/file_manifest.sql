SELECT
    object_key, file_name, stem, size_bytes, kind, output_key,
    CASE WHEN kind = 'workbook' THEN count(*) OVER (PARTITION BY output_key) > 1 END AS key_clash,
    output_key IN (SELECT object_key FROM stored_files) AS overwrites
FROM listed_files
