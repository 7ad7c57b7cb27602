-- Each raw line with its text after each cleaning pass.
SELECT line_id, feed_id, epoch_us(received_at) AS received_us, value,
       regexp_replace(value, '([\pL\pN_]RT:)|RT:', '\1', 'g') AS text_1,
       replace(text_1, '#', '') AS text_2,
       regexp_replace(text_2, '(http|www[^\n])[^\t-\r\x1c-\x20\x85\pZ]+', '', 'g') AS text_3,
       replace(text_3, '"', '') AS text_4,
       replace(text_4, chr(10), '') AS text_5,
       regexp_replace(text_5, '^[\t-\r\x1c-\x20\x85\pZ]+|[\t-\r\x1c-\x20\x85\pZ]+$', '', 'g') AS text_6
FROM raw_lines
