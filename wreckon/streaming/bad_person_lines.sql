SELECT line_id, reason, line_text
FROM ${split_delivery_lines}
WHERE feed = 'primary_person' AND reason IS NOT NULL
