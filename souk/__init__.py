"""souk: marketplace analytics on Apache Spark.

Cleans raw marketplace extracts (orders, items, payments, reviews, customers,
sellers, products, categories, zip-prefix coordinates), models them as a star
schema, and computes revenue, delivery, payment, retention and satisfaction
analyses, RFM customer segments and a low-review risk model. Every step is a
DataFrame function so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
