WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (source_file, delivered_at, year))::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    -- Dates sort as their text does; integers need their own order.
    SELECT
        column_name,
        cell,
        CASE WHEN column_name IN ('new_apprentice', 'total_apprentice_number') THEN TRY_CAST(cell AS INT) END AS number,
        count(*) AS copies
    FROM cells
    GROUP BY ALL
)
SELECT
    column_name,
    sum(copies)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    first(cell ORDER BY number, cell) FILTER (cell IS NOT NULL) AS min_value,
    last(cell ORDER BY number, cell) FILTER (cell IS NOT NULL) AS max_value,
    first(cell ORDER BY copies DESC, number, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY column_name
