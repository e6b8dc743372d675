SELECT
    state, year,
    count(*) AS row_count,
    coalesce(sum(total_apprentice_number), 0)::BIGINT AS stored_total,
    count(*) FILTER (total_apprentice_number IS NULL) AS rows_without_total,
    coalesce(sum(total_apprentice_number::BIGINT - 1), 0)::BIGINT AS surplus,
    count(DISTINCT apprentice_number) AS distinct_apprentices
FROM records
GROUP BY ALL
