"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

ROWS_PER_PIECE = 50_000
# Rows are counted per hash bucket first, so each task shuffles at most this many counts and no key values.
_KEY_BUCKETS = 2**14
# A bitmap of this size is at most about a million rows to broadcast, regardless of the number of keys.
_BITMAP_BITS = 2**26


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if no other operator relies on the join's shuffles. An upstream or
    downstream aggregation or join on the same key shares a shuffle, which keeps the hot key in one task. Wrapping
    the key in an identity expression prevents that reuse. A side that Spark measures as small is still
    broadcast, at no extra cost. A plain join is enough if both sides are unique on the key, or if
    no adjacent operation groups or joins on that key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_key = {keys[0]: F.expr(f"greatest({keys[0]}, {keys[0]})")}
    return (
        left.withColumns(wrapped_key)
        .join(right.withColumns(wrapped_key), keys, how)
        .withColumns(wrapped_key)
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str, partition_key: str
) -> DataFrame:
    """Left join wide, materialized rows to ``table``, preserving their partitioning by ``partition_key``.

    Only the distinct (partition key, join key) pairs are shuffled for the lookup. Rows with a null partition key
    could not be joined back, so if there are any, this falls back to joining the full rows.
    """
    if not rows.filter(f"{partition_key} IS NULL").isEmpty():
        return skew_join(rows, table, on, "left")
    matches = skew_join(rows.select(partition_key, on).distinct(), table, on)
    # Use >= and <= because a second equality would make Spark repartition both sides by both keys.
    join_condition = F.expr(
        f"{partition_key} = _home AND {on} >= _key AND {on} <= _key"
    )
    joined = rows.join(
        matches.withColumnsRenamed({partition_key: "_home", on: "_key"}),
        join_condition,
        "left",
    )
    return joined.selectExpr(on, f"* EXCEPT ({on}, _home, _key)")


def bitmap_semi_join(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Semi join ``rows`` to ``keys``, using a broadcast bitmap to drop most non-matching rows before the shuffle.

    The join key must have the same type on both sides.
    """
    bit_index = f"pmod(xxhash64({on}), {_BITMAP_BITS})"
    word_index = f"{bit_index} div 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    candidates = rows.join(
        F.broadcast(bitmap),
        F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )
    return skew_join(candidates, keys.select(on), on, "left_semi")


def _hash_bucket_sql(on: str) -> str:
    return f"pmod(xxhash64({on}), {_KEY_BUCKETS})"


def is_skewed(rows: DataFrame, on: str) -> bool:
    """Return whether any key has roughly ``ROWS_PER_PIECE`` rows or more. Scans the key and shuffles only counts."""
    bucket_counts = rows.groupBy(F.expr(_hash_bucket_sql(on))).count()
    return bool(
        bucket_counts.selectExpr(
            f"max(count) - sum(count) / {_KEY_BUCKETS} > {ROWS_PER_PIECE}"
        ).first()[0]
    )


def repartition_unless_skewed(
    rows: DataFrame, on: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``on``, so that all downstream aggregations within that key share one shuffle.

    Skewed input is returned unchanged, so those aggregations can reduce it in stages. Callers that know
    the input is not skewed can pass an exact ``num_partitions``, which skips the skew check.
    """
    if num_partitions:
        return rows.repartition(num_partitions, on)
    return rows if is_skewed(rows, on) else rows.repartition(on)


def find_hot_keys(
    rows: DataFrame, on: str, rows_per_piece: int = ROWS_PER_PIECE
) -> DataFrame | None:
    """Return keys with more than ``rows_per_piece`` rows and their salt counts (``_pieces``); None if there are none.

    The result is materialized, so Spark knows its size and broadcasts it only if it is small.
    """
    non_null_rows = rows.filter(f"{on} IS NOT NULL")
    hot_buckets = (
        non_null_rows.groupBy(F.expr(_hash_bucket_sql(on)))
        .count()
        .filter(f"count > {rows_per_piece}")
        .collect()
    )
    if not hot_buckets:
        return None
    candidates = non_null_rows.filter(
        f"{_hash_bucket_sql(on)} IN ({', '.join(str(bucket) for bucket, _ in hot_buckets)})"
    )
    hot_key_counts = candidates.groupBy(on).count().filter(f"count > {rows_per_piece}")
    if hot_key_counts.isEmpty():
        return None
    return materialize(
        hot_key_counts.selectExpr(on, f"ceil(count / {rows_per_piece}) AS _pieces")
    )


def _replicate_for_salts(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    return rows.join(hot_keys, keys, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_pieces, 1) - 1)) AS _salt"
    )


def _add_salt(rows: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_pieces)", "coalesce(pmod(hash(*), _pieces), 0) AS _salt"
    )


def fan_out_join(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Perform a one-to-many left join, spreading parents with very many children across tasks.

    AQE cannot split the right side of a left join, so hot keys are salted. Their child rows get a
    hash-based salt and their parent rows are replicated for each salt value; other keys join as usual.
    """
    hot_keys = find_hot_keys(children, on, rows_per_piece)
    if hot_keys is None:
        return skew_join(parents, children, on, "left")
    salted_children = _add_salt(children, hot_keys, [on]).withColumn(
        "_is_child", F.lit(True)
    )
    # A hot key always has children, so drop the unmatched rows produced by its unused salt values.
    joined = (
        _replicate_for_salts(parents, hot_keys, [on])
        .join(salted_children, [on, "_salt"], "left")
        .filter("_is_child OR _pieces IS NULL")
    )
    return joined.drop("_pieces", "_salt", "_is_child")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], pairs_per_piece: int = 500_000
) -> DataFrame:
    """Perform a many-to-many inner join, salting each key according to its output size.

    AQE sees only the small input, so it would coalesce the partitions of such a join instead of splitting them.
    """
    keys = list(on)
    key_counts = (
        left.groupBy(keys)
        .count()
        .join(right.groupBy(keys).agg(F.count("*").alias("_partners")), keys)
    )
    salt_counts = key_counts.selectExpr(
        *keys, f"least(count, ceil(count / {pairs_per_piece} * _partners)) AS _pieces"
    )
    hot_keys = materialize(salt_counts.filter("_pieces > 1"))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, *keys, "_salt")
        for side in (
            _add_salt(left, hot_keys, keys),
            _replicate_for_salts(right, hot_keys, keys),
        )
    )
    return left.join(right, [*keys, "_salt"]).drop("_pieces", "_salt")
