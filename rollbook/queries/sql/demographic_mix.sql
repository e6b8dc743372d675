WITH cells AS (
    SELECT year, state, dimension, category, count(*) AS new_apprentices
    FROM (
        SELECT year, state, unnest(['sex', 'race', 'age']) AS dimension, unnest([sex, race, age]) AS category
        FROM records
        WHERE new_apprentice = 1
    )
    GROUP BY ALL
)
SELECT
    *,
    new_apprentices / sum(new_apprentices) OVER (PARTITION BY year, dimension, state) AS state_share,
    sum(new_apprentices) OVER (PARTITION BY year, dimension, category)
        / sum(new_apprentices) OVER (PARTITION BY year, dimension) AS national_share
FROM cells
