SELECT
    apprentice_number, fiscal_year, delivered_at, exit_date, start_date, apprentice_status_code, program_number,
    occupation, state
FROM records
WHERE apprentice_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY apprentice_number
    ORDER BY
        fiscal_year DESC NULLS LAST, delivered_at DESC, exit_date DESC NULLS LAST, start_date DESC NULLS LAST,
        apprentice_status_code DESC NULLS LAST, program_number DESC NULLS LAST, occupation DESC NULLS LAST,
        state DESC NULLS LAST
)
