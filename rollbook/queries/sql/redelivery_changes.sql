WITH numbered AS (
    -- Numbering a record's copies within a delivery lets each match at most one earlier copy.
    SELECT
        source_file,
        delivered_at,
        dense_rank() OVER (PARTITION BY source_file ORDER BY delivered_at) AS delivery_no,
        record,
        row_number() OVER (PARTITION BY source_file, delivered_at, record) AS copy_no
    FROM (
        SELECT source_file, delivered_at, struct_pack(*COLUMNS(* EXCLUDE (source_file, delivered_at))) AS record
        FROM records
    )
),
deliveries AS (
    SELECT later.source_file, later.delivered_at, count(*) AS row_count, count(earlier.copy_no) AS kept_rows
    FROM numbered AS later
    LEFT JOIN numbered AS earlier
        ON earlier.source_file = later.source_file
        AND earlier.delivery_no = later.delivery_no - 1
        AND earlier.record IS NOT DISTINCT FROM later.record
        AND earlier.copy_no = later.copy_no
    GROUP BY ALL
)
SELECT
    source_file,
    delivered_at,
    lag(delivered_at) OVER in_order AS replaces,
    kept_rows,
    row_count - kept_rows AS added_rows,
    lag(row_count) OVER in_order - kept_rows AS removed_rows
FROM deliveries
WINDOW in_order AS (PARTITION BY source_file ORDER BY delivered_at)
QUALIFY replaces IS NOT NULL
