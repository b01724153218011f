"""starmart: a dimensional warehouse for marketplace orders, built on Spark.

Raw order, item, payment, review, customer, seller, product and zip-code
sources are staged, loaded into calendar, Type 1 and Type 2 dimensions with
stable surrogate keys, an order-item fact and an order-lifecycle snapshot,
and served through sales and delivery marts, reports, profiles and
data-quality checks.  Every step is a DataFrame plan that Spark optimises
and runs; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
