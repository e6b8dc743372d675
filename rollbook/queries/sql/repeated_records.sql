SELECT
    * EXCLUDE (source_file, delivered_at, year),
    count(*) AS copies,
    count(DISTINCT source_file) AS file_count,
    min(delivered_at) AS first_delivered_at,
    max(delivered_at) AS last_delivered_at
FROM records
GROUP BY ALL
HAVING copies > 1
