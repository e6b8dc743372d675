SELECT fiscal_year AS fiscal_date, count(*) AS apprentices FROM records GROUP BY ALL
