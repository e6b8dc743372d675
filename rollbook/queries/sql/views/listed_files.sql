SELECT
    object_key,
    modified_at,
    octet_length(file_bytes) AS size_bytes,
    string_split(object_key, '/')[-1] AS file_name,
    regexp_replace(file_name, '\.[A-Za-z0-9]+$', '') AS stem,
    CASE
        WHEN regexp_full_match(object_key, 'workbooks/[^/]*\.xlsx?') THEN 'workbook'
        WHEN starts_with(object_key, 'raw_excel_data/') AND object_key ILIKE '%.csv' THEN 'extract'
        WHEN regexp_full_match(object_key, 'processed_apprentice_data/union_apprentice_data_\d{8}_\d{6}/[^/]*\.csv')
            THEN 'snapshot'
        ELSE 'other'
    END AS kind,
    CASE WHEN kind = 'workbook' THEN 'raw_excel_data/' || stem || '.csv' END AS output_key
FROM stored_files
