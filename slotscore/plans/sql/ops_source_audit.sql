-- Rows and distinct orders per source and first reason for which a row can't count.
WITH lines AS (
  SELECT order_id,
         CASE WHEN type IS NULL OR type <> 'product' THEN 'other type'
              WHEN order_id IS NULL THEN 'no order id'
              WHEN created_datetime IS NULL THEN 'no order time'
              WHEN branch_id IS NULL OR branch_name IS NULL THEN 'no branch'
              WHEN brand_id IS NULL OR brand_name IS NULL THEN 'no brand'
              ELSE 'accepted' END AS reason
  FROM order_detail WHERE country = 'AR' AND app = 'rappi'
), stars AS (
  SELECT order_id,
         CASE WHEN order_id IS NULL THEN 'no order id'
              WHEN order_id NOT IN (SELECT order_id FROM lines WHERE reason = 'accepted') THEN 'unknown order'
              WHEN COALESCE(score_1, 0) = 0 AND COALESCE(score_2, 0) = 0 AND COALESCE(score_3, 0) = 0
               AND COALESCE(score_4, 0) = 0 AND COALESCE(score_5, 0) = 0 THEN 'no stars'
              ELSE 'accepted' END AS reason
  FROM reviews WHERE country = 'AR' AND app = 'RP'
)
SELECT 'order_detail' AS source, reason, COUNT(*) AS n_rows, COUNT(DISTINCT order_id) AS n_orders FROM lines GROUP BY reason
UNION ALL
SELECT 'reviews', reason, COUNT(*), COUNT(DISTINCT order_id) FROM stars GROUP BY reason
