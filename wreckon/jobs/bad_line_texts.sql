SELECT line_id, line_text
FROM ${split_delivery_lines}
WHERE reason IS NOT NULL
