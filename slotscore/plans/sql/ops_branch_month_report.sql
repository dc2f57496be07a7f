-- Orders, mean stars and main complaint per branch and month.
WITH months AS (
  SELECT branch_id, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(n_orders) AS BIGINT) AS n_orders, CAST(sum(score_n_orders) AS BIGINT) AS n_rated,
         sum(score_1 + 2 * score_2 + 3 * score_3 + 4 * score_4 + 5 * score_5) / nullif(sum(score_n_orders), 0) AS mean_stars
  FROM {{fact_slot}} GROUP BY ALL
), complaints AS (
  SELECT branch_id, CAST(date_trunc('month', date) AS DATE) AS month, score_option, sum(score_1 + score_2) AS n
  FROM {{fact_options}} GROUP BY ALL
), main AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id, month ORDER BY n DESC, score_option) AS place
  FROM complaints WHERE n > 0
)
SELECT m.branch_id, m.month, m.n_orders, m.n_rated, m.mean_stars, b.mean_stars AS mean_stars_before,
       c.score_option AS main_complaint
FROM months m
LEFT JOIN months b ON b.branch_id = m.branch_id AND b.month + INTERVAL 1 MONTH = m.month
LEFT JOIN main c ON c.branch_id = m.branch_id AND c.month = m.month AND c.place = 1
