SELECT charge_text, count(*) AS row_count
FROM ${upper_case_charges}
WHERE charge IS NOT NULL
GROUP BY charge_text
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
