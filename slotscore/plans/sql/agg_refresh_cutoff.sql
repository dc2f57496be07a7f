SELECT 'slot' AS fact, MIN(date) AS cutoff FROM {{fact_slot_recent}}
UNION ALL
SELECT 'option' AS fact, MIN(date) AS cutoff FROM {{fact_options_recent}}
UNION ALL
SELECT 'product' AS fact, MIN(date) AS cutoff FROM {{fact_products_recent}}
