-- Slot fact over the incremental window of 2024-12-10.
{{fact_slot: load_order_products=load_order_products_recent, load_reviews=load_reviews_recent}}
