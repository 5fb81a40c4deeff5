"""The eight-receipt worked example: one tenant, as_of 2024-07-01.

All rows are made up for the tests. c1..c4 buy, c5 never does; p3 has no category.
"""

import datetime as dt
from decimal import Decimal as D

AS_OF = "2024-07-01"

RECEIPTS = [
    ("t1", "c1", "2024-01-10 10:00", "1000", "1000"),
    ("t2", "c1", "2024-03-10 09:00", "1800", "2000"),
    ("t3", "c1", "2024-06-20 18:00", "3000", "3000"),
    ("t4", "c2", "2023-07-01 12:00", "500", "1000"),
    ("t5", "c3", "2024-07-01 09:00", "150", "150"),
    ("t6", None, "2024-06-20 11:00", "1100", "1000"),
    ("t7", "c4", "2024-01-01 00:00", "200", "200"),
    ("t8", "c4", "2024-01-11 00:00", None, "200"),
]
LINES = [
    ("t1", "p1", "1", "1000", "1000"), ("t2", "p1", "1", "900", "1000"), ("t2", "p2", "1", "900", "1000"),
    ("t3", "p2", "3", "1000", "1000"), ("t4", "p1", "1", "500", "1000"), ("t5", "p3", "1.5", "100", "100"),
    ("t6", "p1", "1", "1100", "1000"), ("t7", "p3", "2", "100", "100"),
]
PRODUCTS = [("p1", "Мяч", "Мячи"), ("p2", "Рюкзак", "Сумки и рюкзаки"), ("p3", "Шнурки", None)]
CUSTOMERS = ["c1", "c2", "c3", "c4", "c5"]


def tables(spark, tenant="x"):
    ts = dt.datetime.fromisoformat
    receipts = spark.createDataFrame(
        [(tenant, i, c, ts(t), None if a is None else D(a), D(b), ts(t)) for i, c, t, a, b in RECEIPTS],
        "tenant_id string, id string, customer_id string, transaction_date timestamp_ntz, "
        "amount decimal(18,2), amount_before_discount decimal(18,2), loaded_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(tenant, t, p, D(q), D(pr), D(pb), None) for t, p, q, pr, pb in LINES],
        "tenant_id string, transaction_id string, product_id string, quantity decimal(18,3), "
        "price decimal(18,2), price_before_discount decimal(18,2), discount_id string")
    products = spark.createDataFrame([(tenant, i, n, c) for i, n, c in PRODUCTS],
                                     "tenant_id string, id string, name string, category string")
    customers = spark.createDataFrame([(tenant, c, c.upper()) for c in CUSTOMERS],
                                      "tenant_id string, id string, name string")
    return receipts, lines, products, customers
