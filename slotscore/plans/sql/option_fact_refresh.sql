SELECT s.* FROM option_fact_store s
WHERE NOT (s.country = 'AR' AND s.app = 'RP')
   OR (SELECT MIN(date) FROM {{fact_options_recent}}) IS NULL
   OR s.date < (SELECT MIN(date) FROM {{fact_options_recent}})
UNION ALL
SELECT * FROM {{fact_options_recent}}
