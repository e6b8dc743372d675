SELECT
    source_file,
    c.name AS column_name,
    count(*) FILTER (c.text IS NULL) AS missing_values,
    count(c.text) FILTER (NOT c.typed) AS lost_values,
    count(*) FILTER (c.typed) AS converted_values,
    min(c.text) FILTER (NOT c.typed) AS lost_example
FROM (SELECT source_file, unnest(checks) AS c FROM typing_checks)
GROUP BY ALL
