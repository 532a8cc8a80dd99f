"""Fulfilment and shipping performance metrics for sellers and routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import hours_between, year_month
from tillstar.functions.geo import great_circle_km
from tillstar.functions.money import money_sum
from tillstar.operators.entities import (
    days_late,
    deduplicate_orders,
    get_first_buyer_states,
    shipping_days,
    join_orders,
    with_state_coordinates,
)
from tillstar.operators.joins import skew_join
from tillstar.operators.running import RunningAggregate, with_running_aggregates
from tillstar.reports.facts import Facts
from tillstar.reports.panels import MIN_ROUTE_ROWS
from tillstar.sources.shop import Shop

# Funnel steps after an order is placed, as (count column, mean duration column, timestamp column).
_FUNNEL_STEPS = (
    ("approved", "approval_hours", "order_approved_date"),
    ("picked_up", "pickup_hours", "pickup_date"),
    ("delivered", "delivery_hours", "delivered_date"),
)


def build_seller_scorecard(shop: Shop) -> DataFrame:
    """Aggregate sales, missed pickup deadlines, late deliveries and mean feedback score for every listed seller.

    An order and each of its feedback rows count once per seller, regardless of how many units the seller supplied.
    """
    order_scores = shop.feedback.groupBy("order_id").agg(
        F.expr("sum(feedback_score) AS score_total"),
        F.expr("count(feedback_score) AS scores"),
    )
    flagged_orders = shop.orders.withColumn("delayed", days_late() > 0)
    orders = deduplicate_orders(flagged_orders, "pickup_date", "delayed").join(
        order_scores, "order_id", "left"
    )
    seller_metrics = (
        skew_join(shop.items, orders, "order_id")
        .groupBy("seller_id", "order_id", "delayed", "score_total", "scores")
        .agg(
            F.expr("count(*) AS units"),
            money_sum("price").alias("revenue"),
            F.expr("count_if(pickup_date > pickup_limit_date) AS late_pickup_units"),
        )
        .groupBy("seller_id")
        .agg(
            F.expr("sum(units) AS units"),
            money_sum("revenue").alias("revenue"),
            F.expr("sum(late_pickup_units) AS late_pickup_units"),
            F.expr("count(*) AS orders"),
            F.expr("count_if(delayed) AS delayed_orders"),
            F.expr("try_divide(sum(score_total), sum(scores)) AS mean_score"),
        )
    )
    scorecard = shop.sellers.select("seller_id").join(
        seller_metrics, "seller_id", "left"
    )
    return scorecard.fillna(
        0, ["units", "revenue", "late_pickup_units", "orders", "delayed_orders"]
    )


def build_fulfilment_funnel(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean duration in hours for each funnel step, by order month.

    An order counts towards a step only if it also completed all previous steps. A negative duration is a data
    error: the order is counted, but the duration is excluded from the mean.
    """
    previous_col = "order_date"
    reached_step = F.lit(True)
    count_exprs, mean_exprs = [], []
    for count_col, mean_col, timestamp_col in _FUNNEL_STEPS:
        reached_step &= F.isnotnull(timestamp_col)
        in_sequence = reached_step & F.expr(f"{timestamp_col} >= {previous_col}")
        count_exprs.append(F.count_if(reached_step).alias(count_col))
        mean_exprs.append(
            F.avg(
                F.when(in_sequence, hours_between(previous_col, timestamp_col))
            ).alias(mean_col)
        )
        previous_col = timestamp_col
    placed_orders = deduplicate_orders(
        orders.filter("order_date IS NOT NULL"),
        "order_date",
        *(step[-1] for step in _FUNNEL_STEPS),
    )
    return placed_orders.groupBy(year_month("order_date").alias("year_month")).agg(
        F.expr("count(*) AS placed"), *count_exprs, *mean_exprs
    )


def compute_route_shipping_percentiles(
    facts: Facts, min_rows: int = MIN_ROUTE_ROWS
) -> DataFrame:
    """Compute exact nearest-rank percentiles of shipping days per route.

    Uses a histogram with one row per route and number of days to avoid sorting each route's fact rows.
    """
    route_window = Window.partitionBy("SellerState", "UserState")
    histogram = (
        facts.rows(known=["SellerState", "UserState", "ShippingDays"])
        .groupBy("SellerState", "UserState", "ShippingDays")
        .agg(F.expr("sum(FactRows) AS FactRows"))
        .withColumn(
            "reached", F.sum("FactRows").over(route_window.orderBy("ShippingDays"))
        )
        .withColumn("shipments", F.sum("FactRows").over(route_window))
    )
    percentiles = [
        F.expr(
            f"min(ShippingDays) FILTER (WHERE reached * 100 >= shipments * {percent}) AS p{percent}_days"
        )
        for percent in (50, 90, 99)
    ]
    eligible_routes = histogram.filter(f"shipments >= {min_rows}").groupBy(
        "SellerState", "UserState", "shipments"
    )
    return eligible_routes.agg(*percentiles, F.expr("max(ShippingDays) AS max_days"))


def compute_seller_peak_backlog(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each seller's peak number of orders awaiting pickup, and when it was first reached.

    The backlog is a running sum of +1 (order) and -1 (pickup) events, which avoids comparing intervals pairwise.
    """
    seller_orders = items.select("seller_id", "order_id").distinct()
    intervals = join_orders(
        seller_orders,
        orders.filter("pickup_date > order_date"),
        "order_date",
        "pickup_date",
    )
    events = (
        intervals.selectExpr(
            "seller_id", "stack(2, order_date, 1, pickup_date, -1) AS (instant, change)"
        )
        .groupBy("seller_id", "instant")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(change = 1) AS placed"))
    )
    return (
        with_running_aggregates(
            events,
            ["seller_id"],
            ["instant"],
            {"already_waiting": RunningAggregate("sum", "change")},
        )
        .groupBy("seller_id")
        .agg(
            F.expr("sum(placed) AS orders"),
            F.expr(
                "min(struct(-(already_waiting + change) AS negated_backlog, instant)) AS peak"
            ),
        )
        .selectExpr(
            "seller_id",
            "orders",
            "-peak.negated_backlog AS peak_waiting",
            "peak.instant AS peak_at",
        )
    )


def compute_delay_score_correlation(facts: Facts) -> DataFrame:
    """Compute the Pearson correlation of delivery delay and feedback score, per category and overall (null category).

    Both columns are integers, so the sums are exact and zero variance is detected without a tolerance.
    """
    terms = {
        "pairs": "1",
        "x": "x",
        "y": "y",
        "xx": "x * x",
        "yy": "y * y",
        "xy": "x * y",
    }
    category_sums = (
        facts.rows("ProductCategory", "DeliveryDelayDays", "FeedbackScore")
        .filter("DeliveryDelayDays IS NOT NULL AND FeedbackScore BETWEEN 1 AND 5")
        .selectExpr(
            "coalesce(ProductCategory, '') AS category",
            "bigint(DeliveryDelayDays) AS x",
            "FeedbackScore AS y",
            "FactRows",
        )
        .groupBy("category")
        .agg(
            *(
                F.expr(f"sum(FactRows * {term}) AS {name}")
                for name, term in terms.items()
            )
        )
    )
    overall_sums = category_sums.selectExpr(
        "string(NULL) AS category",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in terms),
    )

    def co_moment_sql(a: str, b: str) -> str:
        return f"double(CAST(pairs AS DECIMAL(18, 0)) * {a}{b} - CAST({a} AS DECIMAL(18, 0)) * {b})"

    coefficient = f"try_divide({co_moment_sql('x', 'y')}, sqrt({co_moment_sql('x', 'x')} * {co_moment_sql('y', 'y')}))"
    return (
        category_sums.unionByName(overall_sums)
        .selectExpr("category", "pairs", f"{coefficient} AS coefficient")
        .selectExpr(
            "category",
            "pairs",
            "if(abs(coefficient) < 1e-9, 0, coefficient) AS correlation",
        )
    )


def get_shipped_units(shop: Shop) -> DataFrame:
    """Return items that match an order, with ``shipping_days`` and raw seller and buyer states (null if unmatched)."""
    orders = deduplicate_orders(
        shop.orders.withColumn("shipping_days", shipping_days()),
        "user_name",
        "shipping_days",
    )
    orders_with_state = skew_join(
        orders, get_first_buyer_states(shop.users), "user_name", "left"
    )
    return skew_join(shop.items, orders_with_state, "order_id").join(
        shop.sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )


def compute_shipping_cost_by_distance(shop: Shop, band_km: int = 250) -> DataFrame:
    """Compute mean shipping cost and time per band of distance between the seller and buyer states.

    Units with missing origin or destination coordinates are grouped into a null band.
    """
    routes = (
        get_shipped_units(shop)
        .groupBy("seller_state", "customer_state")
        .agg(
            F.expr("count(*) AS units"),
            money_sum("shipping_cost").alias("cost"),
            F.expr("count(shipping_cost) AS priced"),
            F.expr("sum(shipping_days) AS days"),
            F.expr("count(shipping_days) AS timed"),
        )
    )
    routes = with_state_coordinates(
        routes, shop.state_coordinates, "seller_state", "origin"
    )
    routes = with_state_coordinates(
        routes, shop.state_coordinates, "customer_state", "destination"
    )
    return (
        routes.withColumn("km", great_circle_km("origin", "destination"))
        .groupBy(F.expr(f"int(floor(km / {band_km}) * {band_km}) AS band_km"))
        .agg(
            F.expr("sum(units) AS units"),
            F.try_divide(money_sum("cost"), F.sum("priced")).alias(
                "mean_shipping_cost"
            ),
            F.expr("try_divide(sum(days), sum(timed)) AS mean_shipping_days"),
        )
    )
