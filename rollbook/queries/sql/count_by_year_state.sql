SELECT year, state, count(*) AS apprentices FROM records GROUP BY ALL
