-- One summary row per fact of an incremental run for AR/RP, as_of 2024-12-10.
{{run_summary: load_order_products=load_order_products_recent, load_reviews=load_reviews_recent}}
