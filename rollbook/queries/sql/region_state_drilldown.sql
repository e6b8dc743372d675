WITH totals AS (
    SELECT
        year,
        (3 - grouping(region) - grouping(state) - grouping(program_number))::INT AS depth,
        region, state, program_number,
        count(*) AS row_count,
        coalesce(sum(total_apprentice_number), 0)::BIGINT AS total_apprentices
    FROM records
    GROUP BY year, ROLLUP (region, state, program_number)
)
SELECT *, CASE WHEN depth > 0 THEN row_count / sum(row_count) OVER siblings END AS parent_share
FROM totals
WINDOW siblings AS (PARTITION BY year, depth, if(depth > 1, region, NULL), if(depth > 2, state, NULL))
