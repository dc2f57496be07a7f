SELECT s.* FROM slot_fact_store s
WHERE (SELECT MIN(date) FROM {{fact_slot_recent}}) IS NULL
   OR s.date < (SELECT MIN(date) FROM {{fact_slot_recent}})
UNION ALL
SELECT * FROM {{fact_slot_recent}}
