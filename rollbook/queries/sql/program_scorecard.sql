WITH marked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY program_number, occupation) AS occupation_rows,
        bool_or(apprentice_status_code = 'CO') OVER (PARTITION BY program_number, apprentice_number) AS has_completed
    FROM records
    WHERE program_number IS NOT NULL
)
SELECT
    program_number,
    count(*) AS row_count,
    count(DISTINCT apprentice_number) AS apprentices,
    count(DISTINCT apprentice_number) FILTER (has_completed) AS completed,
    count(DISTINCT apprentice_number) FILTER (apprentice_status_code = 'CA' AND NOT has_completed) AS cancelled,
    min(year) AS first_year,
    max(year) AS last_year,
    first(occupation ORDER BY occupation_rows DESC, occupation) FILTER (occupation IS NOT NULL) AS main_occupation
FROM marked
GROUP BY program_number
