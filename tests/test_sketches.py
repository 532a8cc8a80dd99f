"""Compare sketch estimates with exact results, using generated sales that exceed every sketch's capacity."""

from collections import defaultdict
from itertools import combinations, product

import pytest

from tests.support import get_data_dir, collect_sorted_rows, create_shop
from tillstar.analytics import queries, sketches
from tillstar.operators.entities import with_category, join_orders
from tillstar.sources.shop import Shop

NUM_ORDERS = 300_000


@pytest.fixture(scope="module")
def shop(spark):
    """Create a shop where order n is placed by buyer n and delivered after n seconds.

    The order contains product 'a' if n < 200,000, 'b' if n >= 150,000 and 'c' if n = 0.
    """
    ids = spark.range(NUM_ORDERS)
    order_date_expr = (
        "TIMESTAMP_NTZ '2018-01-31 00:00:00' + make_dt_interval(int(id % 2))"
    )
    orders = ids.selectExpr(
        "string(id) AS order_id",
        "string(id) AS user_name",
        f"{order_date_expr} AS order_date",
        f"{order_date_expr} + make_dt_interval(0, 0, 0, id) AS delivered_date",
    )
    products_expr = "array_compact(array(if(id < 200000, 'a', NULL), if(id >= 150000, 'b', NULL), if(id = 0, 'c', NULL)))"
    return create_shop(
        spark,
        products_dataset=[
            {"product_id": name, "product_category": name} for name in "abc"
        ],
        user_dataset=[{"row_id": 0, "user_name": "7200", "customer_state": "VEL"}],
    ).with_tables(
        order_dataset=orders,
        order_item_dataset=ids.selectExpr(
            "string(id) AS order_id", f"explode({products_expr}) AS product_id"
        ),
    )


def test_buyer_rollup_deduplicates_buyers_across_categories(shop):
    estimates = {
        (category, month): n
        for category, month, n in sketches.roll_up_buyers(
            sketches.buyer_summaries(shop)
        ).collect()
    }
    exact = {("C", None): 1, ("C", "2018-01"): 1}
    for category, buyers in {"A": 200_000, "B": 150_000, None: NUM_ORDERS}.items():
        exact |= {
            (category, None): buyers,
            (category, "2018-01"): buyers / 2,
            (category, "2018-02"): buyers / 2,
        }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_category_overlap_is_within_tolerance_and_zero_when_disjoint(shop):
    assert collect_sorted_rows(sketches.estimate_category_overlap(shop)) == [
        (
            "A",
            "B",
            pytest.approx(NUM_ORDERS, rel=0.02),
            pytest.approx(50_000, abs=0.01 * NUM_ORDERS),
        ),
        ("A", "C", pytest.approx(200_000, rel=0.02), pytest.approx(1, abs=5)),
        ("B", "C", pytest.approx(150_001, rel=0.02), 0),
    ]


def test_quantiles_are_within_rank_error(shop):
    hours = [
        pytest.approx(q * NUM_ORDERS / 3600, abs=0.001 * NUM_ORDERS / 3600)
        for q in (0.5, 0.9, 0.99)
    ]
    expected = [
        (None, NUM_ORDERS, *hours),
        ("", NUM_ORDERS - 1, *hours),
        ("Vel", 1, 2.0, 2.0, 2.0),
    ]
    assert (
        collect_sorted_rows(
            sketches.estimate_delivery_quantiles(shop.orders, shop.users)
        )
        == expected
    )


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    items = spark.range(NUM_ORDERS).selectExpr(
        "if(id % 3 = 0, 'giant', string(id)) AS seller_id",
        "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 400 = 1 THEN 'too few' ELSE string(id) END AS product_id",
    )
    assert collect_sorted_rows(sketches.find_heavy_hitters(items)) == [
        (
            "product",
            "just enough",
            pytest.approx(NUM_ORDERS / 200, abs=NUM_ORDERS / 1000),
            NUM_ORDERS,
        ),
        (
            "seller",
            "giant",
            pytest.approx(NUM_ORDERS / 3, abs=NUM_ORDERS / 1000),
            NUM_ORDERS,
        ),
    ]


def test_estimates_on_sample_extracts_are_close_to_exact_counts(spark):
    data_dir = get_data_dir("sf0.1")
    sample = Shop.from_folder(spark, data_dir)
    sales = with_category(
        join_orders(sample.items, sample.orders, "user_name", "order_date"),
        sample.products,
    )
    category_buyers = defaultdict(set)
    rollup_buyers = defaultdict(set)
    for category, user, order_date in sales.select(
        "category", "user_name", "order_date"
    ).collect():
        category_buyers[category].add(user)
        for group in product(
            [category, None], [f"{order_date:%Y-%m}", None] if order_date else []
        ):
            rollup_buyers[group].add(user)

    estimates = {
        (category, month): n
        for category, month, n in queries.approx_buyers_rollup(
            spark, data_dir
        ).collect()
    }
    assert estimates == pytest.approx(
        {group: len(users) for group, users in rollup_buyers.items()}, rel=0.03, abs=1
    )
    assert collect_sorted_rows(queries.approx_category_overlap(spark, data_dir)) == [
        (
            a,
            b,
            len(category_buyers[a] | category_buyers[b]),
            len(category_buyers[a] & category_buyers[b]),
        )
        for a, b in combinations(sorted(category_buyers.keys() - {""}), 2)
    ]


def test_empty_input_returns_grand_total_rows(spark):
    shop = create_shop(spark)
    assert collect_sorted_rows(
        sketches.roll_up_buyers(sketches.buyer_summaries(shop))
    ) == [(None, None, 0)]
    assert collect_sorted_rows(
        sketches.estimate_delivery_quantiles(shop.orders, shop.users)
    ) == [(None, 0, None, None, None)]
