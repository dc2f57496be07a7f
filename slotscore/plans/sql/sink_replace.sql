-- Stored slot rows outside AR/RP, plus the history batch.
SELECT * FROM slot_fact_store WHERE NOT (country = 'AR' AND app = 'RP')
UNION ALL
SELECT * FROM {{fact_slot}}
