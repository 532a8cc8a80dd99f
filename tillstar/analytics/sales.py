"""Sales metrics by product, state and period. Units and revenue come from item rows to avoid double counting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar, year_month
from tillstar.functions.money import money_sum, whole_cents
from tillstar.functions.text import display_name
from tillstar.operators.entities import (
    deduplicate_orders,
    with_buyer_state,
    with_category,
    join_orders,
)
from tillstar.operators.joins import skew_join
from tillstar.operators.running import RunningAggregate, with_running_aggregates
from tillstar.sources.shop import Shop


def _item_aggregates() -> list[Column]:
    return [F.expr("count(*) AS units"), money_sum("price").alias("revenue")]


def _get_orders_with_state(shop: Shop, *columns: str) -> DataFrame:
    return with_buyer_state(
        deduplicate_orders(shop.orders, "user_name", *columns), shop.users
    )


def build_revenue_cube(shop: Shop) -> DataFrame:
    """Aggregate units, distinct orders and revenue by quarter, buyer state and category, with all subtotals.

    Null means "all" and '' means unknown. An order has one quarter and one state, so distinct order counts are
    additive across those dimensions. Only category needs its own grouping set, and the cube expands pre-aggregated
    totals rather than item rows.
    """
    order_totals = (
        with_category(shop.items, shop.products)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(*_item_aggregates())
    )
    orders = _get_orders_with_state(shop, "order_date").selectExpr(
        "order_id",
        "state",
        "coalesce(year(order_date) || '-Q' || quarter(order_date), '') AS quarter",
        "1 AS orders",
    )
    measures = [
        F.expr("sum(units) AS units"),
        F.expr("sum(orders) AS orders"),
        money_sum("revenue").alias("revenue"),
    ]
    dimensions = ["quarter", "state", "category"]
    base_totals = (
        skew_join(order_totals, orders, "order_id").groupBy(dimensions).agg(*measures)
    )
    return base_totals.groupingSets(
        [dimensions, ["quarter", "category"], ["state", "category"], ["category"]],
        *dimensions,
    ).agg(*measures)


def compute_category_monthly_trend(
    shop: Shop, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute units and revenue per category for every calendar month, with growth and a 3-month moving average."""
    orders = shop.orders.filter(calendar.covers("order_date")).withColumn(
        "month", F.expr("trunc(order_date, 'month')")
    )
    monthly_sales = (
        with_category(join_orders(shop.items, orders, "month"), shop.products)
        .groupBy("category", "month")
        .agg(*_item_aggregates())
    )
    months_sql = f"sequence(trunc(DATE '{calendar.first_day}', 'month'), DATE '{calendar.last_day}', INTERVAL 1 MONTH)"
    # A category's map has at most one entry per calendar month.
    gap_filled_sales = (
        monthly_sales.groupBy("category")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month, struct(units, revenue)))) AS sold"
            )
        )
        .selectExpr("category", "sold", f"explode({months_sql}) AS month")
        .selectExpr(
            "category",
            "month",
            "coalesce(sold[month].units, 0) AS units",
            "coalesce(sold[month].revenue, 0) AS revenue",
        )
    )
    category_window = Window.partitionBy("category").orderBy("month")
    return gap_filled_sales.withColumn(
        "previous", F.lag("units").over(category_window)
    ).select(
        "category",
        year_month("month").alias("year_month"),
        "units",
        "revenue",
        F.expr("try_divide(units - previous, previous) AS growth"),
        F.avg("units").over(category_window.rowsBetween(-2, 0)).alias("moving_units"),
    )


def compute_state_demand_spikes(shop: Shop, baseline_days: int = 28) -> DataFrame:
    """Compare each state's daily order count with its trailing average, counting days without orders as 0."""
    baseline_window = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        _get_orders_with_state(shop, "order_date")
        .filter("order_date IS NOT NULL")
        .groupBy("state", F.expr("date(order_date) AS order_day"))
        .agg(F.expr("count(*) AS orders"))
        .withColumn(
            "baseline",
            F.coalesce(F.sum("orders").over(baseline_window), F.lit(0)) / baseline_days,
        )
        .selectExpr("*", "try_divide(orders, baseline) AS surge")
    )


def get_top_products_per_state(shop: Shop, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by units sold in each buyer state, breaking ties by product id."""
    # Filtering directly on the rank lets each task keep only its local top N before the shuffle.
    rank_window = Window.partitionBy("state").orderBy(F.desc("units"), "product_id")
    top_products = (
        skew_join(shop.items, _get_orders_with_state(shop), "order_id")
        .groupBy("state", "product_id")
        .agg(*_item_aggregates())
        .withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {top_n}")
    )
    return with_category(top_products, shop.products).select(
        "state", "position", "product_id", "category", "units", "revenue"
    )


def compute_payment_mix_by_state(shop: Shop) -> DataFrame:
    """Compute each payment type's share of the amount paid and mean number of installments per buyer state."""
    return (
        skew_join(shop.payments, _get_orders_with_state(shop), "order_id")
        .groupBy("state", display_name("payment_type").alias("payment_type"))
        .agg(
            F.expr("count(*) AS payments"),
            money_sum("payment_value").alias("amount"),
            F.expr("avg(payment_installments) AS mean_installments"),
        )
        .withColumn("state_amount", money_sum("amount", over="PARTITION BY state"))
        .selectExpr(
            "state",
            "payment_type",
            "payments",
            "amount",
            "try_divide(amount, state_amount) AS amount_share",
            "mean_installments",
        )
    )


def classify_products_by_revenue(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    revenues = items.groupBy("product_id").agg(
        F.sum(whole_cents("price")).alias("revenue_cents")
    )
    ranked = with_running_aggregates(
        revenues.selectExpr("*", "-revenue_cents AS descending_revenue"),
        keys=[],
        order=["descending_revenue", "product_id"],
        aggregates={
            "products_before": RunningAggregate("sum", "1"),
            "cents_before": RunningAggregate("sum", "revenue_cents"),
            "cents_after": RunningAggregate("sum", "revenue_cents", after=True),
        },
    )
    total_cents_sql = "(cents_before + revenue_cents + cents_after)"
    return ranked.selectExpr(
        "product_id",
        "revenue_cents",
        "products_before + 1 AS position",
        "cents_before + revenue_cents AS cumulative_cents",
        f"""CASE WHEN cents_before * 100BD < {total_cents_sql} * {a_percent}BD THEN 'A'
                 WHEN cents_before * 100BD < {total_cents_sql} * {b_percent}BD THEN 'B'
                 ELSE 'C' END AS revenue_class""",
    )
