"""End-to-end tests for the corpus pipeline. The injected texts and addresses are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm.tokens import get_tokenizer_path
from tillstar.sources.scratch import materialize


def test_pipeline_applies_every_stage(spark, tmp_path):
    docs, labels, benchmark = (
        read_sample_table(spark, name) for name in ("documents", "labels", "benchmark")
    )
    high_quality_df = docs.join(labels, "doc_id").filter(
        "quality = 1 AND n_chars > 1500 AND NOT text RLIKE '[0-9]'"
    )
    # Reverse the inner words of each line to get prose with no near duplicates in the corpus.
    unique_texts = [
        "\n".join(
            " ".join(words[:1] + words[-2:0:-1] + words[1:][-1:])
            for words in map(str.split, text.splitlines())
        )
        for (text,) in collect_sorted_rows(high_quality_df, "text")[::20]
    ]
    injected_texts = [
        unique_texts[0],
        unique_texts[0],
        f"{unique_texts[0]} Ending.",
        f"{unique_texts[1]} {benchmark.first().text}",
        f"{unique_texts[2]} To ana@example.org now.",
        "BUY!! NOW!! $$$ " * 200,
    ]
    input_df = docs.select("doc_id", "text").union(
        create_corpus_df(spark, enumerate(injected_texts, 10_000))
    )
    for name, table in {
        "documents": input_df,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    token_ids_by_doc = {}
    for doc_id, _, chunk in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, "<u4").tolist()
        )
    decode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode
    assert {
        doc_id: decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
        if doc_id >= 10_000
    } == {
        10_000: unique_texts[0],
        10_004: f"{unique_texts[2]} To [EMAIL] now.",
    }
    assert 600 < len(token_ids_by_doc) < 850


def test_stages_preserve_schema_on_edge_cases_and_handle_empty_input(spark):
    docs = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_rows())
    ).selectExpr("*", "bigint(NULL) AS n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            materialize(stage(spark, docs, get_data_dir("sf0.001"))).dtypes
            == docs.dtypes
        )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), get_data_dir("sf0.001")).count() == 0
