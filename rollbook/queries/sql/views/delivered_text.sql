-- The delivered rows without padding, and with blank and NA as null.
SELECT
    nullif(nullif(trim(COLUMNS(* EXCLUDE (source_file, delivered_at)), ' ' || chr(9)), ''), 'NA'),
    source_file,
    delivered_at,
    apprentice_extracts AS stored
FROM apprentice_extracts
