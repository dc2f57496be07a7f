SELECT * FROM order_detail WHERE country = 'AR' AND app = 'rappi'
