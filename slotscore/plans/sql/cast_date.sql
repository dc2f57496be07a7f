SELECT * REPLACE (CAST(date AS TIMESTAMP) AS date) FROM {{fact_slot}}
