SELECT source_file, file_date, received_at, count(*) AS row_count FROM raw_lines GROUP BY ALL
