SELECT delivered_at AS stored_value, strftime(delivered_at, '%Y%m%d_%H%M%S') AS read_as, count(*) AS row_count
FROM apprentice_extracts
GROUP BY ALL
