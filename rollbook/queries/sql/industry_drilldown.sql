WITH levels AS (
    SELECT
        *,
        unnest(
            if(
                regexp_full_match(naics_code, '\d{2,6}'),
                [left(naics_code, digits) FOR digits IN generate_series(2, length(naics_code))],
                [NULL]
            )
        ) AS code_prefix
    FROM records
)
SELECT
    year, code_prefix,
    count(*) AS row_count,
    count(*) FILTER (new_apprentice = 1) AS new_apprentices,
    count(DISTINCT program_number) AS programs
FROM levels
GROUP BY ALL
