SELECT line_id, text_1 AS text FROM cleaning_stages
