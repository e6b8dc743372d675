-- Each delivered row with its dates and integers, and whether each lost its text in typing.
SELECT
    *,
    [
        {'name': 'exit_date', 'text': cleaned.exit_date, 'typed': exit_date IS NOT NULL},
        {'name': 'start_date', 'text': cleaned.start_date, 'typed': start_date IS NOT NULL},
        {'name': 'new_apprentice', 'text': cleaned.new_apprentice, 'typed': new_apprentice IS NOT NULL},
        {'name': 'fiscal_year', 'text': cleaned.fiscal_year, 'typed': fiscal_year IS NOT NULL},
        {
            'name': 'total_apprentice_number',
            'text': cleaned.total_apprentice_number,
            'typed': total_apprentice_number IS NOT NULL
        }
    ] AS checks,
    [c.name FOR c IN checks IF c.text IS NOT NULL AND NOT c.typed] AS lost
FROM delivered_typed
