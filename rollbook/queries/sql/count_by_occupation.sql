SELECT occupation, count(*) AS apprentices FROM records GROUP BY ALL
