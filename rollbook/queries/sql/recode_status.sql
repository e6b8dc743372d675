SELECT apprentice_number, apprentice_status_code FROM labelled_records
