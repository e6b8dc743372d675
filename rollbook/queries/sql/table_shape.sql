SELECT count(*) AS row_count, 17 AS column_count FROM apprentice_extracts
