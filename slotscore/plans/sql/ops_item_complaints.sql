-- Cases that an item and a review reason share, beside what is usual at the brand.
WITH reasons AS (
  SELECT DISTINCT order_id, score_option FROM {{load_reviews}} r
  WHERE order_id IS NOT NULL AND score_option IS NOT NULL
), lines AS (
  SELECT DISTINCT order_id, brand_id, type AS item_type,
         CASE WHEN type = 'product' THEN product_name ELSE topping_name END AS item_name
  FROM order_detail
  WHERE country = 'AR' AND app = 'rappi' AND type IN ('product', 'topping')
    AND brand_id IS NOT NULL AND order_id IN (SELECT order_id FROM reasons)
), cases AS (SELECT DISTINCT order_id, brand_id FROM lines),
n_brand AS (SELECT brand_id, COUNT(*) AS n_brand FROM cases GROUP BY ALL),
n_reason AS (SELECT brand_id, score_option, COUNT(*) AS n_reason FROM cases JOIN reasons USING (order_id) GROUP BY ALL),
n_item AS (
  SELECT brand_id, item_type, item_name, COUNT(*) AS n_item FROM lines WHERE item_name IS NOT NULL GROUP BY ALL
), n_both AS (
  SELECT brand_id, item_type, item_name, score_option, COUNT(*) AS n_both
  FROM lines JOIN reasons USING (order_id) WHERE item_name IS NOT NULL GROUP BY ALL
)
SELECT brand_id, item_type, item_name, score_option, n_both, n_item, n_reason, n_brand,
       (n_both / n_item) / (n_reason / n_brand) AS lift
FROM n_both JOIN n_item USING (brand_id, item_type, item_name) JOIN n_reason USING (brand_id, score_option)
JOIN n_brand USING (brand_id)
