SELECT state, occupation, fiscal_year AS fiscal_date, count(*) AS apprentices, max(delivered_at) AS last_delivered_at
FROM records
GROUP BY ALL
