SELECT program_number, region FROM labelled_records
