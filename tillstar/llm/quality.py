"""A document quality classifier: interpretable rules over text statistics, evaluated as a Spark column expression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.rule_ensemble import RuleEnsemble
from tillstar.llm.tasks import documents, apply_text_udf, make_unique_column_name
from tillstar.llm.text_statistics import STATISTICS, text_statistics


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the holdout set, a deterministic one-third split reserved for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` documents are used, sampled by id hash; their statistics are collected to the driver,
    but not their text. Other label values, null ids and labels with no matching document are ignored. Rows are
    deduplicated, and a document with both labels contributes an example to each class.
    """
    docs = documents(docs)
    labels = labels.filter("quality IN (0, 1)").selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS quality"
    )
    labels = labels.distinct().join(docs.select("doc_id").distinct(), "doc_id")
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    sampled_labels = (
        labels.filter(hash_bucket < max_examples)
        .orderBy(hash_bucket, "doc_id", "quality")
        .limit(max_examples)
    )
    examples = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", _statistics(docs.sparkSession).alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .distinct()
        .orderBy(hash_bucket, "doc_id", "quality", *STATISTICS)
        .limit(max_examples)
        .toArrow()
    )
    return RuleEnsemble.fit(
        {name: examples[name].to_numpy() for name in STATISTICS},
        examples["quality"].to_numpy(),
    )


def with_quality_score(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full ``text`` is high quality.

    Every row is scored from its text alone, without a shuffle. Null text is treated as empty.
    """
    stats_col = make_unique_column_name(docs, f"{output_col}_statistics")
    stats_df = docs.withColumn(stats_col, _statistics(docs.sparkSession))
    return stats_df.withColumn(output_col, model.probability(F.col(stats_col))).drop(
        stats_col
    )


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with their columns unchanged."""
    score_col = make_unique_column_name(docs, "score")
    return (
        with_quality_score(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _statistics(spark: SparkSession) -> Column:
    return apply_text_udf(
        spark, text_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )
