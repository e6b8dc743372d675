SELECT 'state' AS dimension, state AS choice, 0 AS number FROM records WHERE state IS NOT NULL
UNION
SELECT 'occupation', occupation, 0 FROM records WHERE occupation IS NOT NULL
UNION
SELECT 'year', year::VARCHAR, year FROM records WHERE year IS NOT NULL
