"""Queries that run each operator with its production settings on full tables from a directory of Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.chat import format_conversations
from tillstar.llm.decontamination import with_benchmark_matches
from tillstar.llm.licenses import with_licenses
from tillstar.llm.near_duplicates import find_near_duplicate_groups
from tillstar.llm.neighbours import find_nearest_neighbours
from tillstar.llm.packing import pack_documents
from tillstar.llm.pii import PersonalDataTagger, with_pii_spans
from tillstar.llm.pii_examples import generate_synthetic_examples
from tillstar.llm.pii_patterns import PATTERN_KINDS
from tillstar.llm.quality import fit_quality_rules, is_holdout, with_quality_score
from tillstar.llm.repeated_passages import remove_repeated_passages
from tillstar.llm.token_store import TokenStore
from tillstar.llm.tokens import get_tokenizer_path
from tillstar.sources.scratch import new_work_folder


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def chat_role_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, applying the minimum-cost edits that make its roles alternate."""
    return format_conversations(_read_table(spark, data_dir, "conversations"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using rules fitted on the labels outside the holdout set."""
    docs = _read_table(spark, data_dir, "documents")
    model = fit_quality_rules(
        docs, _read_table(spark, data_dir, "labels").filter(~is_holdout())
    )
    return with_quality_score(docs, model).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and the first match with the highest coverage (null if none)."""
    best_match_expr = "get(filter(licenses, found -> found.coverage = array_max(licenses.coverage)), 0) AS best"
    matches_df = with_licenses(_read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "licenses", best_match_expr
    )
    return matches_df.selectExpr(
        "doc_id", "best.*", "size(licenses) AS n_matches", "licenses AS matches"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(_read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of the regex spans."""

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    tagger = PersonalDataTagger.fit(generate_synthetic_examples(spark))
    spans_df = with_pii_spans(_read_table(spark, data_dir, "documents"), tagger).select(
        "doc_id", "personal_data.*"
    )
    return spans_df.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(pattern_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back through the index, and return its location and checksum."""
    docs = _read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs,
        new_work_folder(spark, "token_store"),
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return store.read(store.keys(spark)).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk's checksum, sequence id and offset."""
    chunks = pack_documents(
        _read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items with at least 50% containment in each document, and the maximum containment."""
    docs = _read_table(spark, data_dir, "documents")
    benchmark = _read_table(spark, data_dir, "benchmark")
    return with_benchmark_matches(docs, benchmark, "matches").selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        "array_join(matches.item_id, ',') AS item_ids",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document; return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        _read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
