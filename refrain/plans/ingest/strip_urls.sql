SELECT line_id, regexp_replace(value, '(http|www[^\n])[^\t-\r\x1c-\x20\x85\pZ]+', '', 'g') AS text FROM raw_lines
