"""Bonus balances against movements, worked out by hand; customers and amounts are made up for the test."""

from decimal import Decimal

from tillroll.operators.reconcile import bonus_balance_reconciliation


def test_drift(spark):
    movements = spark.createDataFrame(
        [("t", "a", Decimal(10), "accrual"), ("t", "a", Decimal(-4), "redemption"), ("t", "a", Decimal(1), "redemption"),
         ("t", "b", None, "accrual"), ("t", "d", Decimal(3), "accrual")],
        "tenant_id string, customer_id string, amount decimal(18,2), movement_type string")
    balances = spark.createDataFrame(
        [("t", "a", Decimal(5)), ("t", "b", Decimal(2)), ("t", "c", None)], "tenant_id string, customer_id string, balance decimal(18,2)")
    rows = {r.customer_id: r for r in bonus_balance_reconciliation(movements, balances).collect()}
    got = {k: (r.movements, r.accrued, r.redeemed, r.ledger_balance, r.balance, r.drift, r.drifts) for k, r in rows.items()}
    assert got == {
        "a": (3, 10, 5, 5, 5, 0, False), "b": (1, 0, 0, 0, 2, 2, True),
        "c": (0, 0, 0, 0, None, None, None), "d": (1, 3, 0, 3, None, None, None),
    }
