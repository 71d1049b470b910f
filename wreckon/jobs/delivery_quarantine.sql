SELECT line_id, file_name, line_nbr, reason
FROM ${split_delivery_lines}
WHERE reason IS NOT NULL
