-- Stored slot rows outside AR/RP or before the batch's earliest date, plus the batch.
SELECT s.* FROM slot_fact_store s
WHERE NOT (s.country = 'AR' AND s.app = 'RP')
   OR (SELECT MIN(date) FROM {{fact_slot_recent}}) IS NULL
   OR s.date < (SELECT MIN(date) FROM {{fact_slot_recent}})
UNION ALL
SELECT * FROM {{fact_slot_recent}}
