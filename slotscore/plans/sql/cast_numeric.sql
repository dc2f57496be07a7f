SELECT * FROM {{fact_slot}}
