SELECT received_day, pass_no::INTEGER AS pass_no, count(*) AS line_count,
       count(*) FILTER (texts[pass_no] != texts[pass_no + 1]) AS changed_lines,
       count(*) FILTER (texts[pass_no] != '' AND texts[pass_no + 1] = '') AS emptied_lines,
       sum(length(texts[pass_no]) - length(texts[pass_no + 1]))::BIGINT AS removed_chars
FROM (SELECT make_timestamp(received_us)::DATE AS received_day, unnest(range(1, 7)) AS pass_no,
             [value, text_1, text_2, text_3, text_4, text_5, text_6] AS texts
      FROM cleaning_stages WHERE value IS NOT NULL)
GROUP BY ALL
