"""Schemas for the warehouse's input tables."""

from collections.abc import Mapping

from tillstar.functions.text import quote_identifier

STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
TIMESTAMP = "timestamp_ntz"

ColumnTypes = Mapping[str, str]

ORDER_TIMESTAMPS = (
    "order_date",
    "order_approved_date",
    "pickup_date",
    "delivered_date",
    "estimated_time_delivery",
)
ORDER_COLUMNS = {
    "order_id": STRING,
    "user_name": STRING,
    "order_status": STRING,
    **dict.fromkeys(ORDER_TIMESTAMPS, TIMESTAMP),
}
# The "lenght" misspelling matches the column names in the source extract.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# The warehouse's seven source extracts. row_id increases with the row's position in the source file.
STAGING_SCHEMAS: dict[str, ColumnTypes] = {
    "order_dataset": ORDER_COLUMNS,
    "order_item_dataset": {
        "order_id": STRING,
        "order_item_id": BIGINT,
        "product_id": STRING,
        "seller_id": STRING,
        "pickup_limit_date": TIMESTAMP,
        "price": DOUBLE,
        "shipping_cost": DOUBLE,
    },
    "payment_dataset": {
        "order_id": STRING,
        "payment_sequential": BIGINT,
        "payment_type": STRING,
        "payment_installments": BIGINT,
        "payment_value": DOUBLE,
    },
    "feedback_dataset": {
        "row_id": BIGINT,
        "feedback_id": STRING,
        "order_id": STRING,
        "feedback_score": BIGINT,
        "feedback_form_sent_date": TIMESTAMP,
        "feedback_answer_date": TIMESTAMP,
    },
    "user_dataset": {
        "row_id": BIGINT,
        "user_name": STRING,
        "customer_zip_code": BIGINT,
        "customer_city": STRING,
        "customer_state": STRING,
    },
    "seller_dataset": {
        "seller_id": STRING,
        "seller_zip_code": BIGINT,
        "seller_city": STRING,
        "seller_state": STRING,
    },
    "products_dataset": {
        "product_id": STRING,
        "product_category": STRING,
        **dict.fromkeys(PRODUCT_MEASURES, BIGINT),
    },
}
# Opaque identifiers: "007" and "NA" are valid IDs and must not be parsed as a number or a null.
ID_COLUMNS = ("order_id", "user_name", "product_id", "seller_id", "feedback_id")

# Target types for the flat order-line export, whose columns all arrive as strings.
ORDER_EXPORT_TYPES: ColumnTypes = {
    "order_id": STRING,
    "order_item_id": BIGINT,
    "price": DOUBLE,
    "shipping_cost": DOUBLE,
    "product_weight_g": BIGINT,
    "customer_zip_code": BIGINT,
    "customer_city": STRING,
    "order_status": STRING,
    "order_date": TIMESTAMP,
    "delivered_date": TIMESTAMP,
    "estimated_time_delivery": TIMESTAMP,
    "pickup_limit_date": STRING,
}

INPUT_SCHEMAS: dict[str, ColumnTypes] = {
    **STAGING_SCHEMAS,
    "order_updates": {
        "update_id": BIGINT,
        **ORDER_COLUMNS,
        "updated_at": TIMESTAMP,
        "received_at": TIMESTAMP,
    },
    "order_export": {"row_id": BIGINT, **dict.fromkeys(ORDER_EXPORT_TYPES, STRING)},
    "api_responses": {
        "response_id": BIGINT,
        "endpoint": STRING,
        "fetched_at": TIMESTAMP,
        "http_status": "int",
        "body": STRING,
    },
    "state_coordinates": {
        "state_name": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
    },
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )
