SELECT stored.exit_date AS stored_value, exit_date AS read_as, count(*) AS row_count FROM delivered_typed GROUP BY ALL
