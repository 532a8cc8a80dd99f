"""Dashboard reports.

Unless marked "distinct", order counts are fact row counts: an order counts once per product-seller pair and
feedback row, and means are weighted accordingly. ``analytics.audits.compute_revenue_fanout`` measures this fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import season
from tillstar.functions.money import money_sum
from tillstar.operators.entities import with_state_coordinates
from tillstar.reports.facts import Facts

MIN_ROUTE_ROWS = 10
TOP_STATES = 20


def _weighted_mean(column: str, name: str) -> Column:
    return F.expr(
        f"sum({column} * FactRows) / sum(FactRows) FILTER (WHERE {column} IS NOT NULL) AS {name}"
    )


def key_figures(facts: Facts) -> DataFrame:
    """Return one row of KPIs: distinct orders, revenue, mean quantity and distinct delayed orders.

    ``total_revenue`` counts an order's payment once per fact row, and ``average_installments`` is, despite
    its name, the mean Quantity. Both are null if there are no values to aggregate.
    """
    orders_df = (
        facts.rows("OrderID", "PaymentValue", "Units", "DeliveryDelayDays")
        .groupBy("OrderID")
        .agg(
            F.expr("max(PaymentValue) AS PaymentValue"),
            F.expr("max(DeliveryDelayDays) AS DeliveryDelayDays"),
            F.expr("sum(Units) AS Units"),
            F.expr("sum(FactRows) AS FactRows"),
        )
    )
    return orders_df.agg(
        F.expr("count(OrderID) AS total_orders"),
        F.when(
            F.expr("count(PaymentValue) > 0"), money_sum("PaymentValue", "FactRows")
        ).alias("total_revenue"),
        F.expr(
            "sum(Units) / sum(FactRows) FILTER (WHERE Units IS NOT NULL) AS average_installments"
        ),
        F.expr("count_if(DeliveryDelayDays > 0) AS delayed_orders_count"),
    )


def kpi_summary(facts: Facts) -> DataFrame:
    """Return the KPIs with nulls filled with 0, plus display labels in thousands, billions and units."""
    # format_number rounds a double's exact value half-even; format_string would round its decimal form half-up.
    return (
        key_figures(facts)
        .fillna(0)
        .selectExpr(
            "*",
            "format_number(total_orders / 1e3, '0.00') || 'K' AS orders_label",
            "'$' || format_number(total_revenue / 1e9, '0.00') || 'B' AS revenue_label",
            "format_number(average_installments, '0.00') AS installments_label",
        )
    )


def payment_distribution(facts: Facts) -> DataFrame:
    """Return the fact row count and percentage per payment method, excluding orders without a payment."""
    counts_df = (
        facts.rows(known=["PaymentMethod"])
        .groupBy("PaymentMethod")
        .agg(F.expr("sum(FactRows) AS Count"))
    )
    # The unpartitioned window covers only one row per payment method.
    return counts_df.selectExpr("*", "100 * Count / sum(Count) OVER () AS Percentage")


def _count_by_month(facts: Facts) -> DataFrame:
    fact_df = facts.rows(known=["OrderDateKey"])
    counts_df = fact_df.groupBy(F.expr("OrderDateKey div 100 AS month_key")).agg(
        F.expr("sum(FactRows) AS OrderCount")
    )
    return counts_df.selectExpr(
        "format_string('%04d-%02d', month_key div 100, month_key % 100) AS YearMonth",
        "OrderCount",
    )


def orders_by_month(facts: Facts) -> DataFrame:
    """Count fact rows per order month, sorted chronologically. Orders outside the calendar range are excluded."""
    return _count_by_month(facts).orderBy("YearMonth")


def peak_month(facts: Facts, month: str | None = None) -> DataFrame:
    """Return the month with the most fact rows (earliest on a tie), or the given ``month`` (yyyy-MM) if it has rows."""
    counts_df = _count_by_month(facts)
    if month is not None:
        return counts_df.filter(F.col("YearMonth") == month)
    return counts_df.orderBy(F.desc("OrderCount"), "YearMonth").limit(1)


def orders_by_hour(facts: Facts) -> DataFrame:
    """Count fact rows per order hour across all dates. Orders without a time get a null hour, which sorts first."""
    grouped_by_hour = facts.rows("OrderTimeKey").groupBy(
        F.expr("int(OrderTimeKey div 10000) AS OrderHour")
    )
    return grouped_by_hour.agg(F.expr("sum(FactRows) AS OrderCount")).orderBy(
        "OrderHour"
    )


def orders_by_season(facts: Facts) -> DataFrame:
    """Count fact rows per order season, sorted spring to winter. Orders outside the calendar range are excluded."""
    return (
        facts.rows(known=["OrderDateKey"])
        .groupBy(season("(OrderDateKey div 100 % 100)").alias("Season"))
        .agg(F.expr("sum(FactRows) AS TotalOrders"))
        .orderBy(
            F.expr(
                "array_position(array('Spring', 'Summer', 'Fall', 'Winter'), Season)"
            )
        )
    )


def delay_by_feedback(facts: Facts) -> DataFrame:
    """Return the mean delivery delay per feedback score. On-time deliveries count as 0; null delays are excluded."""
    return (
        facts.rows(known=["FeedbackScore", "DeliveryDelayDays"])
        .groupBy("FeedbackScore")
        .agg(_weighted_mean("DeliveryDelayDays", "AvgDeliveryDelayDays"))
        .orderBy("FeedbackScore")
    )


def route_logistics(facts: Facts, min_rows: int = MIN_ROUTE_ROWS) -> DataFrame:
    """Return order volume, delays and shipping time per route (seller state to buyer state), highest volume first.

    Rows with a null delay count towards the volume and the percentage's denominator, but not the mean delay.
    """
    return (
        facts.rows(
            "DeliveryDelayDays", "ShippingDays", known=["SellerState", "UserState"]
        )
        .groupBy("SellerState", "UserState")
        .agg(
            F.expr("sum(FactRows) AS TotalOrders"),
            F.expr("sum(if(DeliveryDelayDays > 0, FactRows, 0)) AS TotalOrdersDelayed"),
            _weighted_mean("DeliveryDelayDays", "AverageDeliveryDelay"),
            _weighted_mean("ShippingDays", "AvgShippingDays"),
        )
        .filter(f"TotalOrders >= {min_rows}")
        .selectExpr("*", "100 * TotalOrdersDelayed / TotalOrders AS DelayPercentage")
        .orderBy(
            F.desc("TotalOrders"),
            F.desc("AverageDeliveryDelay"),
            "SellerState",
            "UserState",
        )
    )


def _count_by_category_and_method(facts: Facts) -> DataFrame:
    fact_df = facts.rows(known=["ProductCategory", "PaymentMethod"]).filter(
        "ProductCategory != ''"
    )
    return fact_df.groupBy("ProductCategory", "PaymentMethod").agg(
        F.expr("sum(FactRows) AS TotalOrders")
    )


def payment_by_category(facts: Facts) -> DataFrame:
    """Count fact rows per product category and payment method, excluding rows where either is missing."""
    return _count_by_category_and_method(facts).orderBy(
        "ProductCategory", F.desc("TotalOrders"), "PaymentMethod"
    )


def payment_category_rollup(facts: Facts) -> DataFrame:
    """Roll up the ``payment_by_category`` counts into 'method' subtotal rows and 'category' detail rows."""
    grouping_sets = [["PaymentMethod", "ProductCategory"], ["PaymentMethod"]]
    return (
        _count_by_category_and_method(facts)
        .groupingSets(grouping_sets, "PaymentMethod", "ProductCategory")
        .agg(F.expr("sum(TotalOrders) AS TotalOrders"))
        .selectExpr("if(ProductCategory IS NULL, 'method', 'category') AS Level", "*")
    )


def top_states(facts: Facts, count: int = TOP_STATES) -> DataFrame:
    """Return the top buyer states by fact row count, breaking ties by name. A multi-state value forms its own group."""
    grouped_by_state = facts.rows("UserState").groupBy(F.expr("UserState AS State"))
    counts_df = grouped_by_state.agg(F.expr("sum(FactRows) AS PurchaseFrequency"))
    return counts_df.orderBy(F.desc("PurchaseFrequency"), "State").limit(count)


def state_frequency_geo(
    facts: Facts, coordinates: DataFrame, count: int = TOP_STATES
) -> DataFrame:
    """Return ``top_states`` with latitude and longitude, which are null for states missing from ``coordinates``."""
    return (
        with_state_coordinates(
            top_states(facts, count), coordinates, "State", "position"
        )
        .selectExpr(
            "State",
            "PurchaseFrequency",
            "position.latitude AS Latitude",
            "position.longitude AS Longitude",
        )
        .orderBy(F.desc("PurchaseFrequency"), "State")
    )
