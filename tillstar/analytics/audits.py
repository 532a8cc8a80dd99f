"""Data quality checks on the source data for the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar, year_month
from tillstar.functions.money import money_sum, whole_cents
from tillstar.reports.facts import ExtractFacts
from tillstar.schemas import ORDER_TIMESTAMPS
from tillstar.sources.shop import Shop

# The violation predicate for each rule. A comparison with null does not count as a violation.
_TIMELINE_RULES = {
    "no_order_date": "order_date IS NULL",
    "no_estimate": "estimated_time_delivery IS NULL",
    "no_delivery_date": "lower(order_status) = 'delivered' AND delivered_date IS NULL",
    "approved_before_order": "order_approved_date < order_date",
    "pickup_before_approval": "pickup_date < order_approved_date",
    "delivered_before_pickup": "delivered_date < pickup_date",
}


def find_timeline_violations(
    orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per order and violated ``rule``: timestamps missing, out of sequence or outside the calendar."""
    rules = {rule: F.expr(condition) for rule, condition in _TIMELINE_RULES.items()}
    rules["outside_calendar"] = ~calendar.covers(*ORDER_TIMESTAMPS)
    violated_rule = F.explode(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    # Deduplicate after filtering so that only the violations are shuffled.
    return (
        orders.select("order_id", violated_rule.alias("rule"), "order_status")
        .filter("rule IS NOT NULL")
        .distinct()
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the billed and paid amounts for each order, in cents.

    Rows are not deduplicated, so a duplicate payment counts as an overpayment.
    """
    billed = items.select(
        "order_id",
        (whole_cents("price") + whole_cents("shipping_cost")).alias("billed"),
    )
    paid = payments.select("order_id", whole_cents("payment_value").alias("paid"))
    return (
        billed.unionByName(paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.expr("sum(billed) AS billed"), F.expr("sum(paid) AS paid"))
        .selectExpr(
            "order_id",
            "coalesce(billed, 0) AS billed_cents",
            "coalesce(paid, 0) AS paid_cents",
            "coalesce(paid, 0) - coalesce(billed, 0) AS difference_cents",
            """CASE WHEN paid IS NULL THEN 'no_payment'
                    WHEN billed IS NULL THEN 'no_items'
                    WHEN paid = billed THEN 'balanced'
                    WHEN paid > billed THEN 'overpaid'
                    ELSE 'underpaid' END AS outcome""",
        )
    )


def compute_revenue_fanout(shop: Shop) -> DataFrame:
    """Compare monthly revenue counted once per order with the fact table total.

    Join fan-out inflates the fact table total because an order's payment is repeated on each of its fact rows.
    """
    orders = ExtractFacts(shop).rows("order_date", "PaymentValue")
    return (
        orders.groupBy(year_month("order_date").alias("year_month"))
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(FactRows) AS fact_rows"),
            money_sum("PaymentValue").alias("paid_revenue"),
            money_sum("PaymentValue", times="FactRows").alias("fact_revenue"),
        )
        .selectExpr("*", "try_divide(fact_revenue, paid_revenue) AS inflation")
    )
