SELECT * FROM reviews WHERE country = 'AR' AND app = 'RP'
