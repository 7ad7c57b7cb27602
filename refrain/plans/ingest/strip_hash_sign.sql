SELECT line_id, replace(value, '#', '') AS text FROM raw_lines
