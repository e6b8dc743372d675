SELECT stored.start_date AS stored_value, start_date AS read_as, count(*) AS row_count FROM delivered_typed GROUP BY ALL
