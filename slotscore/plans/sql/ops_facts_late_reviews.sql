-- The stored slot rows, with the late days of AR/RP as rebuilt from all history.
SELECT * FROM slot_fact_store
WHERE NOT (country = 'AR' AND app = 'RP' AND date IN (SELECT date FROM {{late_days}}))
UNION ALL
SELECT * FROM {{fact_slot}} WHERE date IN (SELECT date FROM {{late_days}})
