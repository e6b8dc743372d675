SELECT
    sel_state, sel_occupation, sel_year, occupation,
    count(*) AS apprentices,
    (rank() OVER (PARTITION BY sel_state, sel_occupation, sel_year ORDER BY count(*) DESC))::INT AS occupation_rank
FROM selected_records
GROUP BY sel_state, sel_occupation, sel_year, occupation
QUALIFY occupation_rank <= 10
