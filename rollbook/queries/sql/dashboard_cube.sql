SELECT state, occupation, year, count(*) AS apprentices
FROM records
GROUP BY CUBE (state, occupation, year)
HAVING count(*) > 0
    AND (grouping(state) = 1 OR state IS NOT NULL)
    AND (grouping(occupation) = 1 OR occupation IS NOT NULL)
    AND (grouping(year) = 1 OR year IS NOT NULL)
