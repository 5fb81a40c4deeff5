"""tillroll: retail loyalty analytics on Spark.

Loads point-of-sale accounting exports into typed warehouse tables, classifies
products with a pluggable language model, builds a per-customer feature table
(RFM, purchase cadence, lifecycle, lifetime value, ABC/XYZ, churn, product
preferences) and answers product, discount, time and cohort reports. Every
operator takes and returns Spark DataFrames and processes all tenants at once;
``tenant_id`` is the first key of every join, grouping and window.
"""

__version__ = "0.1.0"
