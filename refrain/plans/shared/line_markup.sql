-- Each distinct readable line with its links and hashtags. DuckDB lower-cases one character at a time,
-- so the dotted capital I and the final sigma are dealt with first.
SELECT DISTINCT line_id, received_us, tweet, tweet_hash, is_repost,
       list_sort(list_distinct(regexp_extract_all(value, '(?:https?://|www\.)[^\t-\r\x1c-\x20\x85\pZ"]+'))) AS links,
       list_sort(list_distinct([
           lower(regexp_replace(replace(tag, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}]\pM*)Σ($|[\pN_])', '\1ς\2', 'g'))
           FOR tag IN regexp_extract_all(
               regexp_replace(value, '(?:https?://|www\.)[^\t-\r\x1c-\x20\x85\pZ"]+', ' ', 'g'), '#([\pL\pM\pN_]+)', 1)
       ])) AS hashtags
FROM cleaned_lines
WHERE value IS NOT NULL
