import pytest

from sparkwell.plans import commerce, shop
from sparkwell.plans.shop import cleaned_star


@pytest.fixture(scope="module")
def star(spark, sf001):
    return cleaned_star(spark, sf001)


def test_order_ids_are_not_held_whole_by_every_task(spark, capsys):
    orders = spark.range(9).selectExpr("id AS order_id", "if(id = 4, 'pending', 'completed') AS status")
    items = spark.range(18).selectExpr("id % 9 AS order_id", "id % 2 AS product_id", "2 AS quantity",
                                       "CAST(1.5 AS DECIMAL(12, 2)) AS unit_price")
    sales = commerce.product_sales(shop.Star(None, None, orders, items))
    assert {(r.product_id, r.total_quantity_sold, float(r.revenue)) for r in sales.collect()} == {(0, 16, 24.0), (1, 16, 24.0)}
    capsys.readouterr()
    sales.explain()
    assert "Broadcast" not in capsys.readouterr().out
