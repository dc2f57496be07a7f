"""slotscore: order and review fact tables on Apache Spark.

Reads order lines and customer reviews, labels each order with a time-of-day
slot and a week or weekend flag, and builds three fact tables of order counts
and star ratings per branch, brand, day and slot: overall, by review reason
and by product.
"""
