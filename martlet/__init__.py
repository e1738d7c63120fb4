"""martlet: a retail star-schema data mart and its analytics on Spark.

The package turns raw marketplace exports (orders, order lines, payments,
customers, products and a category-name lookup) into a star schema -- an
order-line fact with date, product, category, customer, payment and shipping
dimensions -- and answers business questions over it: headline KPIs, time
series, customer recency and tiers, rankings and Pareto shares, product
volatility and seasonality, data-quality probes and a co-purchase
recommender.

Every analytic is a DataFrame-to-DataFrame function; nothing is collected to
the driver except bounded metadata.  Layout:

* ``sources``   -- declared schemas, raw readers, atomic table writers
* ``functions`` -- column expressions (text cleanup, calendar, money)
* ``operators`` -- reusable distributed building blocks (ordered positions,
  version checks)
* ``plans``     -- the star build and the analytics over it
* ``streaming`` -- Structured Streaming ingest jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
