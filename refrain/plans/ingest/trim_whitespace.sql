SELECT line_id, regexp_replace(value, '^[\t-\r\x1c-\x20\x85\pZ]+|[\t-\r\x1c-\x20\x85\pZ]+$', '', 'g') AS text
FROM raw_lines
