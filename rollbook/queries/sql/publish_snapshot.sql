WITH measured AS (
    SELECT
        nullif(nullif(trim(source_file, ' ' || chr(9)), ''), 'NA') AS source_file,
        total_apprentice_number,
        [
            apprentice_number, program_number, occupation, industry, naics_code, state, region, sex, race, age,
            apprentice_status_code
        ] AS texts,
        [exit_date, start_date, fiscal_year] AS days,
        [new_apprentice, total_apprentice_number] AS numbers
    FROM records
)
SELECT
    source_file,
    'processed_apprentice_data/union_apprentice_data_20250701_090503' AS snapshot_key,
    count(*) AS row_count,
    sum(list_count(texts) + list_count(days) + list_count(numbers))::BIGINT AS filled_values,
    coalesce(sum(list_sum([length(t) FOR t IN texts])), 0)::BIGINT AS text_characters,
    coalesce(sum(total_apprentice_number), 0)::BIGINT AS total_apprentices
FROM measured
GROUP BY source_file
