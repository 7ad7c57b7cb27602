SELECT line_id, event_time FROM cleaned_lines
