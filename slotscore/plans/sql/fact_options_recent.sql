{{fact_options: load_order_products=load_order_products_recent, load_reviews=load_reviews_recent}}
