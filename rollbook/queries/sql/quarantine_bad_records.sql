SELECT unnest(stored), array_to_string(lost, ',') AS lost_columns FROM typing_checks WHERE len(lost) > 0
