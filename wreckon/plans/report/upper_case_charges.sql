-- DuckDB maps letters one to one, so the sharp s is spelt out first, as Unicode upper case does.
SELECT *, upper(replace(charge, 'ß', 'ss')) AS charge_text
FROM charges
