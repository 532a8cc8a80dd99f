"""Tests for text statistics, lasso fitting, rule compilation, and holdout accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.quality import (
    fit_quality_rules,
    is_holdout,
    filter_by_quality_score,
    with_quality_score,
)
from tillstar.llm.rule_ensemble import Condition, RuleEnsemble, fit_lasso_logistic
from tillstar.llm.text_statistics import STATISTICS, text_statistics
from tillstar.operators.frames import create_literal_df


def test_text_statistics_match_hand_computed_values():
    statistics = dict(
        zip(
            STATISTICS,
            text_statistics(pa.array([None, "Go go é.\n\nGo go é.\n#1", "#1"])),
        )
    )
    assert not any(values[0] for values in statistics.values())
    expected = {
        "words": 7,
        "capital_share": 2 / 21,
        "letter_share": 10 / 21,
        "stutter_share": 2 / 7,
        "top_word_share": 4 / 7,
        "repeated_word_share": 4 / 7,
        "repeated_trigram_share": 1 / 5,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert statistics["stutter_share"][2] == 0


def test_lasso_converges_to_sparse_optimum():
    rng = np.random.default_rng(0)
    design = np.vstack([np.ones(2000, bool), rng.random((60, 2000)) < 0.4])
    labels = rng.random(2000) < 1 / (1 + np.exp(1 - 3 * design[1] + 2 * design[2]))
    weights = fit_lasso_logistic(design, labels, penalty=0.02)
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - labels) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_conjunction_is_learned_and_compiled_to_native_spark_expression(spark):
    x, y, noise = np.random.default_rng(1).random((3, 3000))
    statistics = {"x": x, "y": y, "noise": noise}
    labels = (x > 0.3) & (y < 0.6)
    model = RuleEnsemble.fit(
        {name: values[:2000] for name, values in statistics.items()}, labels[:2000]
    )
    assert (
        "x >" in str(model).splitlines()[1]
        and "y <=" in str(model).splitlines()[1]
        and len(model.weights) < 20
    )

    scored_df = spark.createDataFrame(pa.table(statistics)).select(
        model.probability(F.struct("x", "y", "noise"))
    )
    assert "Python" not in scored_df._jdf.queryExecution().toString()
    scores = scored_df.toArrow()[0].to_numpy()
    rule_masks = [
        np.all([cond.holds(statistics[cond.statistic]) for cond in rule], axis=0)
        for rule in model.weights
    ]
    assert scores == pytest.approx(
        1
        / (
            1
            + np.exp(
                -model.intercept - np.dot(list(model.weights.values()), rule_masks)
            )
        )
    )
    assert ((scores >= 0.5) == labels)[2000:].mean() > 0.98


def test_accuracy_on_holdout_labels(spark):
    scored_df = queries.quality_rules(spark, get_data_dir("sf0.1"))
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scored_df.join(
        read_sample_table(spark, "labels", "sf0.1"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.95
        )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    read_sample_table(spark, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(is_holdout(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_sample_table(spark, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(
        queries.quality_rules(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_rules(spark, get_data_dir("sf0.01")))


def test_fit_respects_max_examples(spark):
    docs_df = read_sample_table(spark, "documents")
    model = fit_quality_rules(
        docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), max_examples=50
    )
    assert 25 < round(np.exp(model.intercept)) - 1 <= 50


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    label_rows = [
        (None, 1),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, None),
        (5, 1),
        (6, 1),
        (6, 0),
        (9, 1),
        (10, 7),
        (99, 1),
    ]
    labels_df = with_conflicting_columns(
        create_literal_df(spark, label_rows, "doc_id long, quality int")
    )
    model = fit_quality_rules(docs_df, labels_df)
    scores = collect_sorted_rows(with_quality_score(docs_df, model), "doc_id", "score")
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.5 < dict(scores)[9]

    filtered_df = filter_by_quality_score(
        docs_df, RuleEnsemble(-1.0, {(Condition("words", True, 1000.0),): 2.0})
    )
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id", "score"
    ) == [(9, "extra"), (10, "extra")]
    assert (
        fit_quality_rules(docs_df.limit(0), labels_df)
        == fit_quality_rules(docs_df, labels_df.limit(0))
        == RuleEnsemble(0, {})
    )
    assert with_quality_score(docs_df.limit(0), model).count() == 0
