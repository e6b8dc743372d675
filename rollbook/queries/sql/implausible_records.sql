WITH marked AS (
    SELECT
        source_file,
        count(*) OVER (PARTITION BY source_file) AS file_rows,
        [
            if(exit_date < '1901-01-01' OR exit_date >= '2099-01-01', 'placeholder_exit_date', NULL),
            if(exit_date >= '1901-01-01' AND exit_date < start_date, 'exit_before_start', NULL),
            if(start_date > fiscal_year, 'start_after_fiscal_date', NULL),
            if(apprentice_status_code IN ('CO', 'CA') AND exit_date IS NULL, 'finished_without_exit_date', NULL),
            if(new_apprentice < 0 OR new_apprentice > 1, 'flag_not_0_or_1', NULL),
            if(total_apprentice_number < 0, 'negative_head_count', NULL)
        ] AS broken
    FROM records
)
SELECT source_file, rule, count(*) AS row_count, count(*) / file_rows AS file_share
FROM (SELECT *, unnest(broken) AS rule FROM marked)
WHERE rule IS NOT NULL
GROUP BY source_file, rule, file_rows
