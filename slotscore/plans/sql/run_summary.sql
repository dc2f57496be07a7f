SELECT 'fct_ops_orders_score_slottime' AS fact_table, CAST(COUNT(*) AS BIGINT) AS rows_written,
       CAST(COALESCE(SUM(n_orders), 0) AS BIGINT) AS total, MIN(date) AS first_date, MAX(date) AS last_date
FROM {{fact_slot}}
UNION ALL
SELECT 'fct_ops_orders_score_slottime_options', CAST(COUNT(*) AS BIGINT),
       CAST(COALESCE(SUM(n_reviews), 0) AS BIGINT), MIN(date), MAX(date)
FROM {{fact_options}}
UNION ALL
SELECT 'fct_ops_orders_score_slottime_products', CAST(COUNT(*) AS BIGINT),
       CAST(COALESCE(SUM(n_reviews), 0) AS BIGINT), MIN(date), MAX(date)
FROM {{fact_products}}
