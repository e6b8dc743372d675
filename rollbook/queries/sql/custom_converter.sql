SELECT
    stored.apprentice_number AS raw_number,
    translate(state, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS state,
    CASE WHEN length(regexp_extract(age, '^\d+')) <= 9 THEN TRY_CAST(regexp_extract(age, '^\d+') AS INT) END
        AS age_from,
    coalesce(start_date, CASE WHEN year(slashed) > 0 THEN slashed END) AS start_date,
    NULL::INT AS sponsor_count,
    source_file
FROM (
    SELECT *, try_strptime(regexp_extract(cleaned.start_date, '^\d\d?/\d\d?/\d{4}'), '%m/%d/%Y')::DATE AS slashed
    FROM delivered_typed
)
