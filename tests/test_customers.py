"""Customer scores and baskets against their DuckDB statements, and small cases worked by hand."""

from __future__ import annotations

import pytest
from oracle import assert_matches

from storecast.plans import customers

CASES = [
    (customers.customer_value_scores, customers.CUSTOMER_VALUE_SCORES_SQL, ["customer_id"]),
    (customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL,
     ["product_a", "product_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_result_matches_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), sql, root, key=key)


def test_products_in_baskets(spark, scratch):
    lines = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (2, 3), (3, 3), (4, 1)]
    spark.createDataFrame([(o, p, 1, 0) for o, p in lines],
                          "order_id long, product_id long, quantity int, discount_amount int") \
        .write.parquet(f"{scratch}/order_lines.parquet")
    pair = customers.products_bought_together(spark, scratch).where(
        "product_a = 1 and product_b = 2").first()
    assert (pair.orders_together, pair.orders_a, pair.orders_b) == (2, 3, 2)
    assert pair.lift == pytest.approx(4 / 3)
