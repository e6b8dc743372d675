WITH counts AS (
    SELECT state, year, occupation, count(*) AS apprentices
    FROM records
    GROUP BY occupation, CUBE (state, year)
    HAVING (grouping(state) = 1 OR state IS NOT NULL) AND (grouping(year) = 1 OR year IS NOT NULL)
)
SELECT
    *,
    (rank() OVER (PARTITION BY state, year ORDER BY apprentices DESC))::INT AS occupation_rank,
    apprentices / sum(apprentices) OVER (PARTITION BY state, year) AS share
FROM counts
QUALIFY occupation_rank <= 10
