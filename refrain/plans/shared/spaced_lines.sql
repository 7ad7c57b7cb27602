-- Each readable line, cleaned after its line feeds have become spaces, with the end of its 20-second window.
SELECT epoch_us(received_at) AS received_us,
       time_bucket(INTERVAL 20 SECOND, make_timestamp(received_us)) + INTERVAL 20 SECOND AS window_end,
       replace(regexp_replace(replace(value, chr(10), ' '), '([\pL\pN_]RT:)|RT:', '\1', 'g'), '#', '') AS unmarked,
       replace(regexp_replace(unmarked, '(http|www.)[^\t-\r\x1c-\x20\x85\pZ]+', '', 'g'), '"', '') AS unlinked,
       regexp_replace(unlinked, '^[\t-\r\x1c-\x20\x85\pZ]+|[\t-\r\x1c-\x20\x85\pZ]+$', '', 'g') AS tweet
FROM raw_lines
WHERE value IS NOT NULL
