-- The typed records with their delivery and their calendar year.
SELECT * EXCLUDE (cleaned, stored), year(fiscal_year)::INT AS year FROM delivered_typed
