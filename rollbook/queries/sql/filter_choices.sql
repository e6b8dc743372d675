SELECT unnest(['state', 'occupation', 'year']) AS dimension, 1 AS sort_position, 'All' AS choice
UNION ALL
SELECT dimension, (1 + row_number() OVER (PARTITION BY dimension ORDER BY number, choice))::INT, choice FROM choices
