"""Clean the seven extracts. Null numbers default to 0 and null strings to ''; timestamps stay null.

If ``buckets`` is set, the result is hash-partitioned by order id into that many partitions, with no extra shuffle.
Use it only for tables that are not skewed on order id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.lists import LIST_SEPARATOR, collect_by_position, sorted_list
from tillstar.functions.money import money_sum
from tillstar.functions.text import display_name, null_to_empty, title_case
from tillstar.operators.joins import fan_out_join, repartition_unless_skewed, is_skewed
from tillstar.operators.running import (
    RunningAggregate,
    integer_blocks,
    with_running_aggregates,
)
from tillstar.schemas import PRODUCT_MEASURES

PAYMENT_DETAILS = ("payment_sequential", "payment_installments", "payment_type")
ADDRESS_PARTS = ("user_zip_code", "user_city", "user_state")


def aggregate_payment_details(payments: DataFrame) -> DataFrame:
    """Group payments by order and payment details, returning the row count (``copies``) and total value."""
    return (
        payments.fillna(0)
        .groupBy("order_id", *PAYMENT_DETAILS)
        .agg(
            F.expr("count(*) AS copies"),
            money_sum("payment_value").alias("payment_value"),
        )
        .withColumn("payment_type", display_name("payment_type"))
        .withColumnRenamed("order_id", "payment_id")
    )


def payment_summary_columns() -> list[Column]:
    """Return the aggregates that roll up the output of ``aggregate_payment_details`` to one row per order."""
    list_columns = [
        sorted_list(detail, "copies").alias(detail) for detail in PAYMENT_DETAILS
    ]
    return [*list_columns, money_sum("payment_value").alias("payment_value")]


def clean_payments(payments: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return one row per order with the total paid. Detail lists are sorted independently, so they are not aligned."""
    payment_details = aggregate_payment_details(
        repartition_unless_skewed(payments, "order_id", buckets)
    )
    return payment_details.groupBy("payment_id").agg(*payment_summary_columns())


def clean_feedback(feedback: DataFrame) -> DataFrame:
    """Make ids unique by prefixing each with its occurrence number in ``row_id`` order: 0_a, 0_b, 1_a."""
    if is_skewed(feedback, "feedback_id"):
        running_count = {"occurrence": RunningAggregate("sum", "1")}
        numbered = with_running_aggregates(
            feedback,
            ["feedback_id"],
            ["row_id"],
            running_count,
            integer_blocks("row_id"),
        )
    else:
        occurrence_window = Window.partitionBy("feedback_id").orderBy("row_id")
        numbered = feedback.withColumn(
            "occurrence", F.row_number().over(occurrence_window) - 1
        )
    return numbered.selectExpr(
        "concat(occurrence, '_', feedback_id) AS feedback_id",
        "order_id",
        "coalesce(feedback_score, 0) AS feedback_score",
        "* EXCEPT (row_id, occurrence, feedback_id, order_id, feedback_score)",
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Fill null measures with 0 and convert category codes to display names."""
    return products.fillna(0, list(PRODUCT_MEASURES)).withColumn(
        "product_category", display_name("product_category")
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Cast each seller's zip code to a string and convert city and state to title case."""
    return sellers.withColumns(
        {
            "seller_zip_code": F.expr("string(coalesce(seller_zip_code, 0))"),
            "seller_city": title_case("seller_city"),
            "seller_state": title_case("seller_state"),
        }
    )


def unpivot_addresses(
    users: DataFrame, parts: Sequence[str] = ADDRESS_PARTS
) -> DataFrame:
    """Unpivot each address to one row per part: ``user_id``, ``row_id``, ``part`` name and cleaned ``value``."""
    cleaned = users.withColumnRenamed("user_name", "user_id").withColumns(
        {
            "user_zip_code": F.expr("string(coalesce(customer_zip_code, 0))"),
            "user_city": title_case("customer_city"),
            "user_state": title_case("customer_state"),
        }
    )
    # Unlike unpivot, stack preserves the input partitioning in the query plan.
    stack_args = ", ".join(f"'{part}', {part}" for part in parts)
    return cleaned.selectExpr(
        "user_id", "row_id", f"stack({len(parts)}, {stack_args}) AS (part, value)"
    )


def build_address_histories(
    address_values: DataFrame, parts: Sequence[str] = ADDRESS_PARTS
) -> DataFrame:
    """Return one row per buyer. For each address part, ``<part>_seen`` pairs each distinct value with its first
    ``row_id``, earliest first, and ``<part>`` holds those values as a delimited string.
    """
    return (
        address_values.groupBy("user_id", "part", "value")
        .agg(F.expr("min(row_id) AS row_id"))
        .groupBy("user_id")
        .agg(
            *(
                collect_by_position("value", "row_id", where=f"part = '{part}'").alias(
                    f"{part}_seen"
                )
                for part in parts
            )
        )
        .withColumns(
            {part: F.array_join(f"{part}_seen.value", LIST_SEPARATOR) for part in parts}
        )
    )


def clean_users(users: DataFrame, parts: Sequence[str] = ADDRESS_PARTS) -> DataFrame:
    """Return one row per buyer, listing the distinct values of each address part in first-seen order."""
    return build_address_histories(
        unpivot_addresses(repartition_unless_skewed(users, "user_name"), parts), parts
    ).select("user_id", *parts)


def clean_order_headers(orders: DataFrame) -> DataFrame:
    """Rename ``user_name`` to ``user_id`` and replace null order statuses with ''."""
    return orders.withColumnRenamed("user_name", "user_id").withColumn(
        "order_status", null_to_empty("order_status")
    )


def clean_orders(
    orders: DataFrame, cleaned_feedback: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Left join orders to cleaned feedback ids, with one row per match. Orders without feedback are kept."""
    feedback_ids = cleaned_feedback.select("order_id", "feedback_id")
    if not buckets:
        return fan_out_join(clean_order_headers(orders), feedback_ids, "order_id")
    # Clean headers after the shuffle: Spark may change the partition count of two shuffles that feed a join directly.
    headers = clean_order_headers(
        repartition_unless_skewed(orders, "order_id", buckets)
    )
    return headers.join(
        repartition_unless_skewed(feedback_ids, "order_id", buckets), "order_id", "left"
    )


def clean_order_items(items: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return one row per order, product and seller, with its item numbers, summed amounts and quantity."""
    line_keys = ["order_id", "product_id", "seller_id"]
    amount_sums = [
        money_sum(amount).alias(amount) for amount in ("price", "shipping_cost")
    ]
    return (
        repartition_unless_skewed(items, "order_id", buckets)
        .fillna(0, ["order_item_id"])
        .groupBy(*line_keys, "order_item_id")
        .agg(F.expr("count(*) AS copies"), *amount_sums)
        .groupBy(line_keys)
        .agg(
            sorted_list("order_item_id", "copies").alias("order_item_id"),
            *amount_sums,
            F.expr("sum(copies) AS quantity"),
        )
        .select(
            "order_id",
            "order_item_id",
            "price",
            "shipping_cost",
            "product_id",
            "seller_id",
            "quantity",
        )
    )
