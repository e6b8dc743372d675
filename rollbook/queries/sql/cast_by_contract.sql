SELECT exit_date, start_date, new_apprentice, fiscal_year, total_apprentice_number, source_file FROM records
