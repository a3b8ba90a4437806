SELECT * EXCLUDE (r, fetched_at) FROM wire_file_records
