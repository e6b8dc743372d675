SELECT
    stored.total_apprentice_number AS stored_value,
    CASE
        WHEN regexp_full_match(total_apprentice_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(total_apprentice_number AS DOUBLE)
    END AS read_as,
    count(*) AS row_count
FROM delivered_text
GROUP BY ALL
