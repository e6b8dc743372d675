SELECT
    sel_state, sel_occupation, sel_year,
    fiscal_year AS fiscal_date,
    count(*) AS apprentices,
    (row_number() OVER (PARTITION BY sel_state, sel_occupation, sel_year ORDER BY fiscal_year NULLS LAST))::INT
        AS sort_position
FROM selected_records
GROUP BY sel_state, sel_occupation, sel_year, fiscal_year
