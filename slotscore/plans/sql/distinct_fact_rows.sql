SELECT DISTINCT * FROM {{project_fact_grain}}
