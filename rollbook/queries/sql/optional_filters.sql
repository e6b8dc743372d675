SELECT sel_state, sel_occupation, sel_year, count(*) AS apprentices FROM selected_records GROUP BY ALL
