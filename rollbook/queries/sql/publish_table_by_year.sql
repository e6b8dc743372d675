SELECT
    year,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    coalesce(sum(total_apprentice_number), 0)::BIGINT AS total_apprentices
FROM (SELECT *, max(delivered_at) OVER (PARTITION BY source_file) AS last_delivered_at FROM records)
WHERE year IS DISTINCT FROM 2020 OR delivered_at = last_delivered_at
GROUP BY year
