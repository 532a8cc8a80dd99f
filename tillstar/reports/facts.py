"""Fact data sources for reports, backed by a stored star schema or directly by the extracts."""

from collections.abc import Sequence, Set
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar, time_key
from tillstar.functions.money import money_sum
from tillstar.operators import cleaning
from tillstar.operators.entities import aggregate_order_lines, shipping_days
from tillstar.operators.joins import fan_out_join, skew_join
from tillstar.operators.star import DIMENSIONS, FACT_TABLE, Tables, delay_days
from tillstar.schemas import ORDER_COLUMNS
from tillstar.sources.shop import Shop

# Payment types reported individually. Orders with multiple payments always fall under OTHER_METHODS.
PAYMENT_METHODS = ("Credit Card", "Blipay", "Voucher")
OTHER_METHODS = "Others"


def _method_index_sql(payment_type: str) -> str:
    """Return SQL for a type's 1-based index in ``PAYMENT_METHODS``, or 0. Ignores case and treats ``_`` as a space."""
    methods = ", ".join(f"'{method.lower()}'" for method in PAYMENT_METHODS)
    return f"coalesce(array_position(array({methods}), lower(replace({payment_type}, '_', ' '))), 0)"


def _method_name(index_expr: str) -> Column:
    return F.get(F.lit([OTHER_METHODS, *PAYMENT_METHODS]), F.expr(f"int({index_expr})"))


def _select_report_columns(
    df: DataFrame, columns: Sequence[str], known: Sequence[str]
) -> DataFrame:
    if known:
        df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in known))
    return df.select(*known, *columns, "FactRows")


class Facts(Protocol):
    """A source of fact rows enriched with dimension attributes."""

    def rows(self, *columns: str, known: Sequence[str] = ()) -> DataFrame:
        """Return the requested columns plus ``FactRows``, the number of fact rows each output row represents.

        Fact columns: OrderID, OrderDateKey, OrderTimeKey, UserState, PaymentValue, DeliveryDelayDays,
        ShippingDays and Units (the total Quantity of those fact rows). Dimension attributes: PaymentMethod,
        FeedbackScore, ProductCategory and SellerState, each null if there is no matching dimension row.
        Columns in ``known`` are also returned, and rows with a null in any of them are dropped.
        """


class StarFacts:
    """Facts read from star schema tables, joining only the dimensions a report requests."""

    _DIMENSION_OF = {
        "PaymentMethod": "dim_payments",
        "FeedbackScore": "dim_feedbacks",
        "ProductCategory": "dim_products",
        "SellerState": "dim_sellers",
    }

    def __init__(self, star: Tables) -> None:
        payments_df = star["dim_payments"].withColumn(
            "PaymentMethod", _method_name(_method_index_sql("PaymentType"))
        )
        self._star = {**star, "dim_payments": payments_df}

    def rows(self, *columns: str, known: Sequence[str] = ()) -> DataFrame:
        """See ``Facts.rows``."""
        df = self._star[FACT_TABLE].selectExpr(
            "*", "Quantity AS Units", "1L AS FactRows"
        )
        for attribute, dimension in self._DIMENSION_OF.items():
            if attribute in (*columns, *known):
                join_key = DIMENSIONS[dimension].key
                df = df.join(
                    self._star[dimension].select(join_key, attribute), join_key, "left"
                )
        return _select_report_columns(df, columns, known)


class ExtractFacts:
    """Facts equivalent to ``StarFacts``, computed from the extracts without building the star schema.

    An order's fact rows are the cross product of its duplicates, lines and feedback rows. Pre-aggregating these and
    multiplying the counts keeps the cost linear in the input size, even when the fact table would fan out.
    """

    _LINE_ATTRIBUTES = frozenset({"ProductCategory", "SellerState"})
    _DATES_BEHIND = {
        "OrderDateKey": ["order_date"],
        "DeliveryDelayDays": ["delivered_date", "estimated_time_delivery"],
    }

    def __init__(self, shop: Shop, calendar: Calendar = DEFAULT_CALENDAR) -> None:
        self._shop = shop
        self._calendar = calendar

    def rows(self, *columns: str, known: Sequence[str] = ()) -> DataFrame:
        """See ``Facts.rows``. Columns from the orders extract can also be requested.

        The result has one row per order unless FeedbackScore, ProductCategory or SellerState is requested.
        """
        requested_columns = {*columns, *known}
        needs_line_grain = not self._LINE_ATTRIBUTES.isdisjoint(requested_columns)
        df = self._orders(known).join(
            self._feedback(requested_columns), "order_id", "left"
        )
        if requested_columns & {"PaymentValue", "PaymentMethod"}:
            df = df.join(self._payments(), "order_id", "left")
        if not needs_line_grain:
            df = df.join(self._line_totals(), "order_id", "left")
        if "UserState" in requested_columns:
            user_states_df = cleaning.clean_users(
                self._shop.users, ["user_state"]
            ).toDF("user_name", "UserState")
            df = skew_join(df, user_states_df, "user_name", "left")
        if not self._LINE_ATTRIBUTES.isdisjoint(known):
            df = skew_join(self._lines(requested_columns), df, "order_id")
        elif needs_line_grain:
            df = fan_out_join(df, self._lines(requested_columns), "order_id")
        weight_expr = "copies * coalesce(forms, 1)"
        weighted_df = df.selectExpr(
            "*",
            f"{weight_expr} * quantity AS Units",
            f"{weight_expr} * coalesce(lines, 1) AS FactRows",
        )
        return _select_report_columns(weighted_df, columns, known)

    def _orders(self, known: Sequence[str]) -> DataFrame:
        # Duplicate rows of an order are identical, so the calendar filter can be pushed down to the scan.
        date_columns = [
            name for column in known for name in self._DATES_BEHIND.get(column, ())
        ]
        orders_df = (
            self._shop.orders.filter(self._calendar.covers(*date_columns))
            if date_columns
            else self._shop.orders
        )
        agg_exprs = [
            F.expr(f"first({name}) AS {name}")
            for name in ORDER_COLUMNS
            if name != "order_id"
        ]
        orders_df = orders_df.groupBy("order_id").agg(
            F.expr("count(*) AS copies"), *agg_exprs
        )
        return orders_df.withColumns(
            {
                "OrderID": F.expr("order_id"),
                "OrderDateKey": self._calendar.date_key("order_date"),
                "OrderTimeKey": time_key("order_date"),
                "DeliveryDelayDays": delay_days(self._calendar),
                "ShippingDays": shipping_days(),
            }
        )

    def _feedback(self, requested_columns: Set[str]) -> DataFrame:
        scores_df = self._shop.feedback.selectExpr(
            "order_id", "coalesce(feedback_score, 0) AS FeedbackScore"
        )
        return scores_df.groupBy(
            "order_id", *(requested_columns & {"FeedbackScore"})
        ).agg(F.expr("count(*) AS forms"))

    def _payments(self) -> DataFrame:
        method_index_expr = (
            f"if(count(*) = 1, max({_method_index_sql('payment_type')}), 0)"
        )
        return self._shop.payments.groupBy("order_id").agg(
            money_sum("payment_value").alias("PaymentValue"),
            _method_name(method_index_expr).alias("PaymentMethod"),
        )

    def _line_totals(self) -> DataFrame:
        lines_df = aggregate_order_lines(self._shop.items)
        return lines_df.groupBy("order_id").agg(
            F.expr("count(*) AS lines"), F.expr("sum(quantity) AS quantity")
        )

    def _lines(self, requested_columns: Set[str]) -> DataFrame:
        lines_df = aggregate_order_lines(self._shop.items).selectExpr(
            "*", "1L AS lines"
        )
        if "ProductCategory" in requested_columns:
            products_df = cleaning.clean_products(self._shop.products)
            categories_df = products_df.selectExpr(
                "product_id", "product_category AS ProductCategory"
            )
            lines_df = lines_df.join(categories_df, "product_id", "left")
        if "SellerState" in requested_columns:
            sellers_df = cleaning.clean_sellers(self._shop.sellers)
            lines_df = lines_df.join(
                sellers_df.selectExpr("seller_id", "seller_state AS SellerState"),
                "seller_id",
                "left",
            )
        return lines_df
