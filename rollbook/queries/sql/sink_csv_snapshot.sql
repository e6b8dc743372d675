SELECT
    * EXCLUDE (delivered_at, year) REPLACE (nullif(nullif(trim(source_file, ' ' || chr(9)), ''), 'NA') AS source_file),
    'processed_apprentice_data/union_apprentice_data_20250701_090503' AS snapshot_key
FROM records
