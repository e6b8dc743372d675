SELECT
    industry, occupation,
    count(*) AS apprentices,
    (rank() OVER (PARTITION BY industry ORDER BY count(*) DESC))::INT AS occupation_rank
FROM records
GROUP BY industry, occupation
QUALIFY occupation_rank <= 10
