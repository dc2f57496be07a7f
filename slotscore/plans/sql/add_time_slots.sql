-- Loaded product lines with the seven time-slot columns.
SELECT l.*, {{time_labels}}
FROM {{load_order_products}} l
