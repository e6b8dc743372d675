SELECT
    sel_state, sel_occupation, sel_year, year, state,
    count(*) AS apprentices,
    (row_number() OVER (
        PARTITION BY sel_state, sel_occupation, sel_year ORDER BY state NULLS LAST, year NULLS LAST
    ))::INT AS sort_position
FROM selected_records
GROUP BY sel_state, sel_occupation, sel_year, year, state
