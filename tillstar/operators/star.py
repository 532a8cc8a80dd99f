"""The star schema: five entity dimensions, the date and time dimensions, and the fact table.

The fact table's grain is one row per order row, product-seller pair and feedback row. An order without items or
feedback still has a row, and the order's total payment is repeated on each of its rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar, time_key
from tillstar.operators import cleaning
from tillstar.operators.calendar import date_dimension, time_dimension
from tillstar.operators.entities import (
    days_late,
    aggregate_order_lines,
    payment_totals,
    shipping_days,
)
from tillstar.operators.frames import LazyTables, union_all
from tillstar.operators.joins import fan_out_join, find_hot_keys, lookup_join, skew_join
from tillstar.sources.shop import Shop

Tables = Mapping[str, DataFrame]
Selection = Callable[[DataFrame], DataFrame]

FACT_TABLE = "fact_order_items"
DATE_TABLE = "date_d"
TIME_TABLE = "times_d"


class Dimension(NamedTuple):
    """A dimension's cleaned source table and source-to-target column mapping. The primary key comes first."""

    source: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns.values()))

    def of(self, cleaned_df: DataFrame) -> DataFrame:
        """Project the cleaned table onto the dimension's columns."""
        return cleaned_df.select(*self.columns).toDF(*self.columns.values())


# Published table and column names of the star schema.
DIMENSIONS = {
    "dim_users": Dimension(
        "users_d",
        {
            "user_id": "UserID",
            "user_zip_code": "UserZIPCode",
            "user_city": "UserCity",
            "user_state": "UserState",
        },
    ),
    "dim_feedbacks": Dimension(
        "feedback_d",
        {
            "feedback_id": "FeedbackID",
            "feedback_score": "FeedbackScore",
            "feedback_form_sent_date": "FeedbackFormSentDate",
            "feedback_answer_date": "FeedbackAnswerDate",
        },
    ),
    "dim_payments": Dimension(
        "payment_d",
        {
            "payment_id": "PaymentID",
            "payment_value": "PaymentValue",
            "payment_installments": "PaymentInstallments",
            "payment_sequential": "PaymentSequential",
            "payment_type": "PaymentType",
        },
    ),
    "dim_products": Dimension(
        "products_d",
        {
            "product_id": "ProductID",
            "product_category": "ProductCategory",
            "product_name_lenght": "ProductNameLength",
            "product_description_lenght": "ProductDescriptionLength",
            "product_photos_qty": "ProductPhotosQuantity",
            "product_weight_g": "ProductWeightInGrams",
            "product_length_cm": "ProductLengthInCm",
            "product_height_cm": "ProductHeightInCm",
            "product_width_cm": "ProductWidthInCm",
        },
    ),
    "dim_sellers": Dimension(
        "sellers_d",
        {
            "seller_id": "SellerID",
            "seller_city": "SellerCity",
            "seller_state": "SellerState",
            "seller_zip_code": "SellerZIPCode",
        },
    ),
}
STAR_TABLES = (FACT_TABLE, *DIMENSIONS, DATE_TABLE, TIME_TABLE)

# Each order lifecycle timestamp adds a <role>DateKey and a <role>TimeKey to the fact table.
TIMESTAMP_ROLES = {
    "Order": "order_date",
    "Delivered": "delivered_date",
    "EstimatedDelivery": "estimated_time_delivery",
    "OrderApproved": "order_approved_date",
    "Pickup": "pickup_date",
}
FACT_COLUMNS = {
    "OrderID": "string",
    "UserID": "string",
    "ProductID": "string",
    "SellerID": "string",
    "PaymentID": "string",
    "FeedbackID": "string",
    "OrderDateKey": "bigint",
    "OrderTimeKey": "bigint",
    "PaymentValue": "double",
    "UserState": "string",
    "DeliveredDateKey": "bigint",
    "DeliveredTimeKey": "bigint",
    "DeliveryDelayCheck": "string",
    "DeliveryDelayDays": "int",
    "EstimatedDeliveryDateKey": "bigint",
    "EstimatedDeliveryTimeKey": "bigint",
    "OrderApprovedDateKey": "bigint",
    "OrderApprovedTimeKey": "bigint",
    "OrderStatus": "string",
    "PickupDateKey": "bigint",
    "PickupTimeKey": "bigint",
    "Quantity": "int",
    "ShippingDays": "int",
}
_FACT_SOURCE_COLUMNS = {
    "OrderID": "order_id",
    "UserID": "user_id",
    "ProductID": "product_id",
    "SellerID": "seller_id",
    "PaymentID": "payment_id",
    "FeedbackID": "feedback_id",
    "PaymentValue": "payment_value",
    "UserState": "user_state",
    "OrderStatus": "order_status",
    "Quantity": "quantity",
}


def build_dimension_sources(
    shop: Shop, calendar: Calendar = DEFAULT_CALENDAR
) -> Tables:
    """Return the cleaned source tables for the seven dimensions, keyed by table name."""
    return LazyTables(
        {
            "payment_d": lambda: cleaning.clean_payments(shop.payments),
            "feedback_d": lambda: cleaning.clean_feedback(shop.feedback),
            "products_d": lambda: cleaning.clean_products(shop.products),
            "sellers_d": lambda: cleaning.clean_sellers(shop.sellers),
            "users_d": lambda: cleaning.clean_users(shop.users),
            DATE_TABLE: lambda: date_dimension(shop.spark, calendar),
            TIME_TABLE: lambda: time_dimension(shop.spark),
        }
    )


def build_dimensions(cleaned_tables: Tables) -> Tables:
    """Return the seven dimensions, keyed by table name."""
    entity_dimensions = {
        name: dimension.of(cleaned_tables[dimension.source])
        for name, dimension in DIMENSIONS.items()
    }
    return {
        **entity_dimensions,
        DATE_TABLE: cleaned_tables[DATE_TABLE],
        TIME_TABLE: cleaned_tables[TIME_TABLE],
    }


def date_time_keys(calendar: Calendar) -> dict[str, Column]:
    """Return an order's ten date and time keys. Both dimensions are dense, so computing the keys avoids ten joins."""
    keys = {}
    for role, timestamp in TIMESTAMP_ROLES.items():
        keys[f"{role}DateKey"] = calendar.date_key(timestamp)
        keys[f"{role}TimeKey"] = time_key(timestamp)
    return keys


def delay_days(calendar: Calendar) -> Column:
    """Return the days from estimated to actual delivery: 0 if not late, null unless the calendar covers both dates."""
    return F.when(
        calendar.covers("delivered_date", "estimated_time_delivery"),
        F.greatest(days_late(), F.lit(0)),
    )


def delivery_measures(calendar: Calendar) -> dict[str, Column]:
    """Return an order's delay flag, delay days and shipping days. A null delay is not flagged."""
    delay = delay_days(calendar)
    return {
        "DeliveryDelayCheck": F.when(delay > 0, "TRUE").otherwise("FALSE"),
        "DeliveryDelayDays": delay,
        "ShippingDays": shipping_days(),
    }


def _build_fact(
    orders: DataFrame,
    users: DataFrame,
    build_child_tables: Callable[[Selection], Sequence[DataFrame]],
    hot_keys: DataFrame | None,
    calendar: Calendar,
    *,
    stored: bool = False,
) -> DataFrame:
    """Join orders to users and to the child tables, keyed by ``order_id``, built from the selected rows.

    Order rows are shuffled twice: for the user join, and then for all child tables, which are co-partitioned. Tables
    ``stored`` bucketed by order are not shuffled, apart from the IDs needed for the user lookup. Only orders in
    ``hot_keys`` use salted joins. Products and sellers contribute no columns; the key audit validates their IDs.
    """
    user_states = users.select("user_id", "user_state")

    def join_order_subset(filter_join_type: str) -> DataFrame:
        def filter_orders(df: DataFrame) -> DataFrame:
            return (
                df
                if hot_keys is None
                else df.join(hot_keys, "order_id", filter_join_type)
            )

        if filter_join_type == "left_semi":
            enriched_orders = skew_join(
                filter_orders(orders), user_states, "user_id", "left"
            )
            return reduce(
                partial(fan_out_join, on="order_id"),
                build_child_tables(filter_orders),
                enriched_orders,
            )
        if stored:
            enriched_orders = lookup_join(
                filter_orders(orders), user_states, "user_id", "order_id"
            )
            child_tables = build_child_tables(filter_orders)
        else:
            enriched_orders = skew_join(
                filter_orders(orders), user_states, "user_id", "left"
            )
            child_tables = build_child_tables(
                lambda df: filter_orders(df).repartition("order_id")
            )
        return reduce(
            lambda acc, child_df: acc.join(child_df, "order_id", "left"),
            child_tables,
            enriched_orders,
        )

    fact = (
        join_order_subset("left_anti")
        if hot_keys is None
        else join_order_subset("left_anti").unionByName(join_order_subset("left_semi"))
    )
    return fact.withColumns(
        {**date_time_keys(calendar), **delivery_measures(calendar)}
    ).selectExpr(
        *(
            f"CAST({_FACT_SOURCE_COLUMNS.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in FACT_COLUMNS.items()
        )
    )


def _find_hot_orders(*tables: DataFrame) -> DataFrame | None:
    return find_hot_keys(union_all(df.select("order_id") for df in tables), "order_id")


def build_fact_from_extracts(
    shop: Shop, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the fact table directly from the extracts, skipping the cleaned tables' unused list columns."""
    feedback = cleaning.clean_feedback(shop.feedback).select("order_id", "feedback_id")

    def build_child_tables(filter_orders: Selection) -> list[DataFrame]:
        payments = payment_totals(filter_orders(shop.payments)).withColumn(
            "payment_id", F.col("order_id")
        )
        return [
            payments,
            filter_orders(feedback),
            aggregate_order_lines(filter_orders(shop.items)),
        ]

    orders = cleaning.clean_order_headers(shop.orders)
    users = cleaning.clean_users(shop.users, ["user_state"])
    hot_keys = _find_hot_orders(shop.orders, shop.items, shop.feedback, shop.payments)
    return _build_fact(orders, users, build_child_tables, hot_keys, calendar)


def build_star_from_extracts(
    shop: Shop, calendar: Calendar = DEFAULT_CALENDAR
) -> Tables:
    """Build the dimension and fact tables, keyed by table name, without a stored cleaned layer."""
    return {
        **build_dimensions(build_dimension_sources(shop, calendar)),
        FACT_TABLE: build_fact_from_extracts(shop, calendar),
    }


def build_fact_from_cleaned(
    cleaned_tables: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the fact table from the cleaned layer."""
    payments = cleaned_tables["payment_d"].selectExpr(
        "payment_id AS order_id", "payment_id", "payment_value"
    )
    order_lines = cleaned_tables["order_item_d"].select(
        "order_id", "product_id", "seller_id", "quantity"
    )
    orders = cleaned_tables["orders_d"]
    hot_keys = _find_hot_orders(cleaned_tables["orders_d"], order_lines)
    return _build_fact(
        orders,
        cleaned_tables["users_d"],
        lambda filter_orders: [filter_orders(payments), filter_orders(order_lines)],
        hot_keys,
        calendar,
        stored=True,
    )
