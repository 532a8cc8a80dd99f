"""Buyer retention, RFM scoring and linked account detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import year_month
from tillstar.functions.money import whole_cents
from tillstar.operators.components import connected_components
from tillstar.operators.entities import days_late, deduplicate_orders, join_orders
from tillstar.operators.joins import skew_join
from tillstar.operators.running import (
    RunningAggregate,
    integer_blocks,
    with_running_aggregates,
)
from tillstar.sources.scratch import materialize

# Maps each score column to the expression it ranks. Recency is negated so that higher is always better.
_RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "spend_score": "spend_cents",
}
_RFM_LEVELS = 5


def compute_repurchase_after_delay(
    orders: DataFrame, within_days: int = 90
) -> DataFrame:
    """Compute the repurchase rate within ``within_days`` of a first order, by that order's year and on-time status."""
    dated_orders = orders.filter("order_date IS NOT NULL").withColumn(
        "days_late", days_late()
    )
    first_orders = (
        dated_orders.groupBy("user_name")
        .agg(F.expr("min(struct(order_date, order_id, days_late)) AS first"))
        .selectExpr(
            "user_name",
            "first.order_date AS first_date",
            """CASE WHEN first.days_late > 0 THEN 'late'
                    WHEN first.days_late <= 0 THEN 'on_time'
                    ELSE 'unknown' END AS first_delivery""",
        )
    )
    is_repurchase = f"order_date > first_date AND order_date <= first_date + INTERVAL {within_days} DAYS"
    return (
        skew_join(
            dated_orders.select("user_name", "order_date"), first_orders, "user_name"
        )
        .groupBy(
            "user_name", F.expr("year(first_date) AS first_year"), "first_delivery"
        )
        .agg(F.expr(f"any({is_repurchase}) AS came_back"))
        .groupBy("first_year", "first_delivery")
        .agg(F.expr("count(*) AS buyers"), F.expr("count_if(came_back) AS returned"))
        .selectExpr("*", "returned / buyers AS return_rate")
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month."""
    # Collect distinct months rather than orders so the set stays small even for the most active buyer.
    active_months = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("user_name")
        .agg(F.expr("collect_set(trunc(order_date, 'month')) AS months"))
        .selectExpr("array_min(months) AS first_month", "explode(months) AS month")
    )
    return (
        active_months.groupBy("first_month", "month")
        .agg(F.expr("count(*) AS active_buyers"))
        .withColumn("cohort", year_month("first_month"))
        .selectExpr(
            "cohort",
            "int(months_between(month, first_month)) AS months_since",
            "active_buyers",
            "max(active_buyers) OVER (PARTITION BY cohort) AS cohort_size",
        )
        .selectExpr("*", "active_buyers / cohort_size AS retention")
    )


def compute_buyer_activity(orders: DataFrame, spend_per_order: DataFrame) -> DataFrame:
    """Compute and materialize each buyer's ``recency_days``, distinct dated ``orders`` and total ``spend`` on them.

    ``spend_per_order`` has ``order_id`` and ``spend``. Recency is relative to the latest order date in the dataset.
    """
    dated_orders = deduplicate_orders(
        orders.filter("order_date IS NOT NULL"), "user_name", "order_date"
    )
    latest_order_date = orders.selectExpr("date(max(order_date))").scalar()
    buyers = (
        dated_orders.join(spend_per_order, "order_id", "left")
        .groupBy("user_name")
        .agg(
            F.expr("max(order_date) AS last_order"),
            F.expr("count(*) AS orders"),
            F.expr("coalesce(sum(spend), 0) AS spend"),
        )
    )
    return materialize(
        buyers.select(
            "user_name",
            F.datediff(latest_order_date, "last_order").alias("recency_days"),
            "orders",
            "spend",
        )
    )


def compute_rfm_scores(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the exact fraction of buyers ranked lower.

    A cumulative count over each metric's histogram gives the minimum value for each score. These 15 thresholds
    are then applied as column expressions, which avoids sorting or shuffling the buyers.
    """
    spend_per_order = payments.groupBy("order_id").agg(
        F.sum(whole_cents("payment_value")).alias("spend")
    )
    buyers = compute_buyer_activity(orders, spend_per_order).withColumnRenamed(
        "spend", "spend_cents"
    )
    metrics = buyers.selectExpr(
        *(
            f"bigint({expr}) AS {score_col}"
            for score_col, expr in _RFM_SCORE_EXPRESSIONS.items()
        )
    )
    histogram = (
        metrics.unpivot([], None, "score", "merit").groupBy("score", "merit").count()
    )
    ranked = with_running_aggregates(
        histogram,
        ["score"],
        ["merit"],
        {"worse": RunningAggregate("sum", "count")},
        integer_blocks("merit"),
    )
    level_expr = F.expr(f"1 + {_RFM_LEVELS} * worse div {buyers.count()} AS level")
    scores = dict.fromkeys(_RFM_SCORE_EXPRESSIONS, F.lit(1))
    for score_col, level, threshold in sorted(
        ranked.groupBy("score", level_expr).min("merit").collect()
    ):
        scores[score_col] = F.when(
            F.expr(f"{_RFM_SCORE_EXPRESSIONS[score_col]} >= {threshold}"), level
        ).otherwise(scores[score_col])
    return buyers.withColumns(scores)


def find_linked_accounts(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Find connected components of accounts that share a ``feedback_id``, labelled by their minimum ``user_name``.

    Each account gets an edge to the minimum account for that ``feedback_id``, which avoids generating all pairs.
    """
    feedback_users = join_orders(
        feedback.select("feedback_id", "order_id"), orders, "user_name"
    )
    shared_feedback = (
        feedback_users.groupBy("feedback_id")
        .agg(F.expr("min(user_name) AS a"), F.expr("max(user_name) AS last_account"))
        .filter("a != last_account")
    )
    accounts = connected_components(
        skew_join(feedback_users, shared_feedback, "feedback_id").selectExpr(
            "a", "user_name AS b"
        )
    )
    groups = accounts.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    return skew_join(accounts, groups, "component").selectExpr(
        "node AS user_name", "group_id", "group_size"
    )
