SELECT stored.total_apprentice_number AS stored_value, total_apprentice_number AS read_as, count(*) AS row_count
FROM delivered_typed
GROUP BY ALL
