WITH observations AS (
    SELECT *
    FROM records
    WHERE apprentice_number IS NOT NULL AND fiscal_year IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY apprentice_number, fiscal_year
        ORDER BY delivered_at DESC, apprentice_status_code DESC NULLS LAST, program_number DESC NULLS LAST
    )
),
starts AS (
    SELECT *
    FROM observations
    WINDOW by_date AS (PARTITION BY apprentice_number ORDER BY fiscal_year)
    QUALIFY row_number() OVER by_date = 1
        OR apprentice_status_code IS DISTINCT FROM lag(apprentice_status_code) OVER by_date
        OR program_number IS DISTINCT FROM lag(program_number) OVER by_date
)
SELECT
    apprentice_number,
    (row_number() OVER by_date)::INT AS period_no,
    apprentice_status_code,
    program_number,
    fiscal_year AS valid_from,
    lead(fiscal_year) OVER by_date AS valid_to
FROM starts
WINDOW by_date AS (PARTITION BY apprentice_number ORDER BY fiscal_year)
