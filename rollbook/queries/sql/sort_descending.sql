SELECT
    occupation,
    count(*) AS apprentices,
    (row_number() OVER (ORDER BY count(*) DESC, occupation NULLS LAST))::INT AS sort_position
FROM records
GROUP BY occupation
