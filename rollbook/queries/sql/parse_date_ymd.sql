SELECT
    stored.fiscal_year AS stored_value,
    CASE
        WHEN starts_with(fiscal_year, '0000') THEN NULL
        WHEN regexp_full_match(fiscal_year, '\d{8}') THEN try_strptime(fiscal_year, '%Y%m%d')::DATE
        WHEN regexp_full_match(fiscal_year, '\d{4}([-/.]\d\d?){2}')
            THEN TRY_CAST(translate(fiscal_year, '/.', '--') AS DATE)
    END AS read_as,
    count(*) AS row_count
FROM delivered_text
GROUP BY ALL
