WITH spellings AS (
    SELECT occupation, count(*) AS row_count FROM records WHERE occupation IS NOT NULL GROUP BY ALL
),
lowered AS (
    SELECT *, translate(nfc_normalize(occupation), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM spellings
)
SELECT
    occupation,
    first_value(occupation) OVER (kin ORDER BY row_count DESC, occupation) AS preferred_spelling,
    row_count,
    (sum(row_count) OVER kin)::BIGINT AS family_rows
FROM lowered
WINDOW kin AS (PARTITION BY trim(regexp_replace(plain, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '))
QUALIFY count(*) OVER kin > 1
