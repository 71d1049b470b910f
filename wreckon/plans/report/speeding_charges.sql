SELECT *
FROM ${upper_case_charges}
WHERE contains(charge_text, 'SPEED')
