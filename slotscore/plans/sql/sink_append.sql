SELECT * FROM slot_fact_store
UNION ALL
SELECT * FROM {{fact_slot_recent}}
