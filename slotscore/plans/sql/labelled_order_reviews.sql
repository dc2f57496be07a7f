-- Joined rows with order date and time-slot labels.
SELECT j.*, CAST(j.created_datetime AS DATE) AS date,
       {{time_labels}}
FROM {{join_orders_reviews}} j
