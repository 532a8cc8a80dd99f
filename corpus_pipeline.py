"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns the same columns as its input.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.pii import PersonalDataTagger, mask_personal_data
from tillstar.llm.pii_examples import generate_synthetic_examples
from tillstar.llm.quality import fit_quality_rules, is_holdout, filter_by_quality_score
from tillstar.llm.tokens import get_tokenizer_path
from tillstar.session import build_session
from tillstar.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules fitted on the labels. Null text is scored as an empty string."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_holdout())
    return filter_by_quality_score(docs, fit_quality_rules(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates. Rows with no words or a null id are not matched."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII in each document and recompute ``n_chars`` if present. Null text stays null."""
    masked_df = mask_personal_data(
        docs, PersonalDataTagger.fit(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their CRC32 and its position in a 1,024-token sequence."""
    return pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_pii),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and deleted once the next one is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return spark.read.parquet(f"{data_dir}/documents.parquet")
        *upstream_stages, (_, stage) = stages
        with scratch_scope() as materialize_output:
            return materialize_output(
                stage(spark, run_stages(upstream_stages), data_dir)
            )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder of documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
