-- Each delivered row typed, beside its cleaned text and its stored form.
WITH parts AS (
    SELECT
        *,
        delivered_text AS cleaned,
        regexp_extract(exit_date, '^(\d\d?)/(\d\d?)/(\d{4})', ['m', 'd', 'y']) AS exit_parts,
        regexp_extract(fiscal_year, '^(\d\d?)/(\d\d?)/(\d{4})', ['m', 'd', 'y']) AS fiscal_parts,
        regexp_extract(
            start_date, '^(\d\d?) +(\d\d?) +(\d{4}) +(\d\d?):(\d\d?):(\d\d?)', ['m', 'd', 'y', 'hh', 'mm', 'ss']
        ) AS start_parts
    FROM delivered_text
),
candidates AS (
    SELECT
        *,
        list_transform(
            [
                {'whole': exit_date, 'y': exit_parts.y, 'm': exit_parts.m, 'd': exit_parts.d},
                {'whole': fiscal_year, 'y': fiscal_parts.y, 'm': fiscal_parts.m, 'd': fiscal_parts.d},
                {'whole': start_date, 'y': start_parts.y, 'm': start_parts.m, 'd': start_parts.d}
            ],
            lambda p: TRY_CAST(
                if(p.y = '', regexp_extract(p.whole, '^\d{4}-\d\d-\d\d'), concat_ws('-', p.y, p.m, p.d)) AS DATE
            )
        ) AS days,
        list_transform(
            [new_apprentice, total_apprentice_number],
            lambda n: CASE
                WHEN regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trunc(TRY_CAST(n AS DOUBLE))
            END
        ) AS numbers,
        start_parts.y = '' OR (
            TRY_CAST(start_parts.hh AS INT) < 24
            AND TRY_CAST(start_parts.mm AS INT) < 60
            AND TRY_CAST(start_parts.ss AS INT) < 60
        ) AS start_time_fits
    FROM parts
)
SELECT * EXCLUDE (exit_parts, fiscal_parts, start_parts, days, numbers, start_time_fits) REPLACE (
    CASE WHEN year(days[1]) > 0 THEN days[1] END AS exit_date,
    CASE WHEN year(days[2]) > 0 THEN days[2] END AS fiscal_year,
    CASE WHEN year(days[3]) > 0 AND start_time_fits THEN days[3] END AS start_date,
    CASE WHEN abs(numbers[1]) <= 2147483647 THEN TRY_CAST(numbers[1] AS INT) END AS new_apprentice,
    CASE WHEN abs(numbers[2]) <= 2147483647 THEN TRY_CAST(numbers[2] AS INT) END AS total_apprentice_number
)
FROM candidates
