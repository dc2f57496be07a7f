SELECT order_id, option, {{recode}} AS score_option FROM reviews
