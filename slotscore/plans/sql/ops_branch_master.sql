-- The value found on the most orders of a branch, for each describing column.
WITH lines AS (
  SELECT *, trim(branch_name, ' ') AS name, trim(brand_name, ' ') AS brand FROM order_detail WHERE branch_id IS NOT NULL
), branch_names AS (
  SELECT branch_id, name AS value, row_number() OVER (
    PARTITION BY branch_id ORDER BY count(DISTINCT order_id) DESC, name) AS place
  FROM lines WHERE name IS NOT NULL GROUP BY branch_id, name
), brand_ids AS (
  SELECT branch_id, brand_id AS value, row_number() OVER (
    PARTITION BY branch_id ORDER BY count(DISTINCT order_id) DESC, brand_id) AS place
  FROM lines WHERE brand_id IS NOT NULL GROUP BY branch_id, brand_id
), brand_names AS (
  SELECT branch_id, brand AS value, row_number() OVER (
    PARTITION BY branch_id ORDER BY count(DISTINCT order_id) DESC, brand) AS place
  FROM lines WHERE brand IS NOT NULL GROUP BY branch_id, brand
), countries AS (
  SELECT branch_id, country AS value, row_number() OVER (
    PARTITION BY branch_id ORDER BY count(DISTINCT order_id) DESC, country) AS place
  FROM lines WHERE country IS NOT NULL GROUP BY branch_id, country
)
SELECT l.branch_id, any_value(n.value) AS branch_name, any_value(i.value) AS brand_id, any_value(b.value) AS brand_name,
       any_value(c.value) AS country, count(DISTINCT l.branch_name) AS n_spellings, count(DISTINCT l.order_id) AS n_orders,
       CAST(min(l.created_datetime) AS DATE) AS first_date, CAST(max(l.created_datetime) AS DATE) AS last_date
FROM lines l
LEFT JOIN branch_names n ON n.branch_id = l.branch_id AND n.place = 1
LEFT JOIN brand_ids i ON i.branch_id = l.branch_id AND i.place = 1
LEFT JOIN brand_names b ON b.branch_id = l.branch_id AND b.place = 1
LEFT JOIN countries c ON c.branch_id = l.branch_id AND c.place = 1
GROUP BY l.branch_id
