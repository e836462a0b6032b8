SELECT file_name, line_no, reason, line FROM $csv_records WHERE reason IS NOT NULL
