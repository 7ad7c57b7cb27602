SELECT line_id, replace(value, chr(10), '') AS text FROM raw_lines
