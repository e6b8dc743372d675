-- Each record once for each of the eight standard selections that keeps it.
SELECT sel_state, sel_occupation, sel_year, records.*
FROM records
JOIN (VALUES ('All'), ('MA')) AS states (sel_state) ON sel_state = 'All' OR sel_state = state
JOIN (VALUES ('All'), ('Electrician')) AS occupations (sel_occupation)
    ON sel_occupation = 'All' OR sel_occupation = occupation
JOIN (VALUES ('All'), ('2020')) AS years (sel_year) ON sel_year = 'All' OR sel_year = year::VARCHAR
