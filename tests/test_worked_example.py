"""Expected values of the worked example, derived by hand from the metric definitions."""

import pytest

from tests.fixtures import AS_OF, tables
from tillroll.operators import customers as C
from tillroll.operators import products as P


@pytest.fixture(scope="module")
def example(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def metrics(example):
    receipts, lines, products, _ = example
    m = C.customer_metrics(receipts, lines, products, AS_OF).toPandas()
    return m.set_index("customer_id")


def test_basic_and_rfm(metrics):
    c1 = metrics.loc["c1"]
    assert (c1.total_orders, c1.total_revenue, c1.avg_check, c1.std_check) == (3, 5800.0, 1933.33, 821.92)
    assert (c1.recency, c1.frequency, c1.rfm_score, c1.rfm_segment) == (10, 0.5556, 443, "Лояльные")
    assert (metrics.loc["c2"].rfm_score, metrics.loc["c2"].rfm_segment) == (141, "Потерянные")
    assert (metrics.loc["c3"].recency, metrics.loc["c3"].rfm_score) == (-1, 541)
    assert (metrics.loc["c4"].total_revenue, metrics.loc["c4"].rfm_segment) == (200.0, "Засыпающие")


def test_cadence(metrics):
    c1 = metrics.loc["c1"]
    assert (c1.customer_age_days, c1.avg_days_between, c1.std_days_between) == (172, 80.5, 21.5)
    assert str(c1.expected_next_order) == "2024-09-09" and c1.days_overdue == 0
    assert (c1.purchase_regularity, c1.activity_rate) == (0.7892, 0.6)
    c2 = metrics.loc["c2"]  # one-time buyer: mean = median = age, std 0
    assert (c2.avg_days_between, c2.median_days_between, c2.std_days_between) == (365, 365, 0)
    assert (c2.purchase_regularity, c2.activity_rate) == (1.0, 0.0833)
    c4 = metrics.loc["c4"]
    assert str(c4.expected_next_order) == "2024-01-21" and c4.days_overdue == 162


def test_lifecycle_value_and_trends(metrics):
    assert metrics.loc["c1"].lifecycle_stage == "Активный"
    assert metrics.loc["c3"].lifecycle_stage == "Новый"
    assert metrics.loc["c4"].lifecycle_stage == "Потерянный"
    assert (metrics.loc["c1"].sleep_factor, metrics.loc["c1"].prob_alive) == (0.1242, 0.9586)
    assert (metrics.loc["c3"].sleep_factor, metrics.loc["c3"].prob_alive) == (-0.0333, 1.0111)
    assert metrics.loc["c1"].clv_predicted == 12355.19
    assert metrics.loc["c2"].clv_predicted == 4000.0
    assert metrics.loc["c3"].clv_predicted == 1820.0
    assert [metrics.loc[c].abc_xyz_segment for c in ["c1", "c2", "c3", "c4"]] == ["AX", "BX", "CZ", "CX"]
    c1 = metrics.loc["c1"]
    assert (c1.revenue_trend, c1.check_trend, c1.frequency_trend) == (0.0714, 1.1429, -0.5)
    c4 = metrics.loc["c4"]
    assert (c4.revenue_trend, c4.check_trend, c4.frequency_trend) == (0.0, 0.0, -1.0)


def test_preferences(metrics):
    assert (metrics.loc["c1"].favorite_sku, metrics.loc["c1"].cross_sell_potential) == ("Рюкзак", 0.4)
    assert (metrics.loc["c2"].favorite_sku, metrics.loc["c2"].cross_sell_potential) == ("Мяч", 0.2)
    assert metrics.loc["c3"].favorite_sku == "Шнурки" and metrics.loc["c3"].favorite_category is None


def test_product_reports(example):
    receipts, lines, products, _ = example
    sizes = {r.basket_size: (r.transactions, float(r.revenue)) for r in P.basket_size_distribution(lines, receipts).collect()}
    assert sizes == {"1 товар": (3, 2600.0), "10+ товаров": (1, 150.0), "2-3 товара": (3, 5000.0)}
    abc = {r.product_id: (float(r.revenue), r.cumulative_pct, r.abc_class) for r in P.product_abc(lines, products).collect()}
    assert abc == {"p2": (3900.0, 50.32, "A"), "p1": (3500.0, 95.48, "C"), "p3": (350.0, 100.0, "C")}
    summary = {r.abc_class: r.products for r in P.product_abc_summary(lines, products).collect()}
    assert summary == {"A": 1, "B": 0, "C": 2}
    pair = P.category_cross_sell(lines, receipts, products, min_support=1).collect()
    named = [r for r in pair if {r.category1, r.category2} == {"Мячи", "Сумки и рюкзаки"}][0]
    assert (named.co_occurrences, named.cat1_total, named.cat2_total) == (1, 4, 2)
    assert (named.lift_from_cat1, named.lift_from_cat2) == (25.0, 50.0)
