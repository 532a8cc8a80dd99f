from tests.support import collect_sorted_rows, table
from tillstar.operators import cleaning


def test_payment_lists_are_sorted_independently_and_keep_duplicates(spark):
    columns = (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
    rows = [
        ("o", 1, "voucher", 10, 0.1),
        ("o", 1, "VOUCHER", 10, 0.2),
        ("o", 10, "credit_card", 2, 0.3),
        ("p", None, None, None, None),
    ]
    payments_df = table(
        spark, "payment_dataset", [dict(zip(columns, row)) for row in [*rows, rows[-1]]]
    )
    assert collect_sorted_rows(cleaning.clean_payments(payments_df)) == [
        ("o", "1, 1, 10", "2, 10, 10", "Credit Card, Voucher, Voucher", 0.6),
        ("p", "0, 0", "0, 0", ", ", 0.0),
    ]


def test_feedback_is_numbered_in_row_id_order_with_sparse_ids(spark):
    id_pairs = [(2**40, "a"), (5, "b"), (-3, "a"), (70_000, "a"), (70_001, "a")]
    feedback_df = table(
        spark,
        "feedback_dataset",
        [
            {"row_id": n, "feedback_id": feedback_id, "order_id": str(n)}
            for n, feedback_id in id_pairs
        ],
    )
    assert collect_sorted_rows(
        cleaning.clean_feedback(feedback_df),
        "feedback_id",
        "order_id",
        "feedback_score",
    ) == [
        ("0_a", "-3", 0),
        ("0_b", "5", 0),
        ("1_a", "70000", 0),
        ("2_a", "70001", 0),
        ("3_a", str(2**40), 0),
    ]


def test_addresses_are_listed_in_first_seen_order(spark):
    addresses = [(3, "vel", 7), (1, "VEL", None), (4, None, 7), (2, "MOR", 100)]
    rows = [
        {
            "row_id": n,
            "user_name": "u",
            "customer_state": state,
            "customer_zip_code": zip_code,
        }
        for n, state, zip_code in addresses
    ]
    assert collect_sorted_rows(
        cleaning.clean_users(table(spark, "user_dataset", rows))
    ) == [("u", "0, 100, 7", "", "Vel, Mor, ")]


def test_item_keys_with_hyphenated_ids_do_not_collide(spark):
    items = [
        (10, "p-1", "s", 1.5),
        (2, "p-1", "s", None),
        (2, "p-1", "s", 2.0),
        (None, "p", "1-s", 4.0),
    ]
    rows = [
        {
            "order_id": "o",
            "order_item_id": item_id,
            "product_id": product_id,
            "seller_id": seller_id,
            "price": price,
        }
        for item_id, product_id, seller_id, price in items
    ]
    assert collect_sorted_rows(
        cleaning.clean_order_items(table(spark, "order_item_dataset", rows))
    ) == [
        ("o", "0", 4.0, 0.0, "p", "1-s", 1),
        ("o", "2, 2, 10", 3.5, 0.0, "p-1", "s", 3),
    ]
