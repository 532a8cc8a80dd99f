"""Tests for fragment encoding against the reference tokenizer, perfect hashing, and token store round trips."""

import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm import queries, tokens
from tillstar.llm.perfect_hash import PerfectHash
from tillstar.llm.token_store import TokenStore
from tillstar.llm.tokens import Encoder, get_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ7'.!=< \n\t\r\x1c\x85\u00a0\u2003\u3000\u0301\u0338éΣİ漢😀",
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
]


@cache
def both_encoders(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_with_reference(text, name=WORD_BPE, end_id=1):
    return [
        *both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = both_encoders(name)[0].encode(pa.array(texts, pa.string()), 1)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_with_reference(t, name) for t in texts
    ]


def test_unrecognized_tokenizer_encodes_full_texts_correctly_when_cache_overflows(
    monkeypatch,
):
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 2)
    config = json.loads(Path(get_tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    tokenizer = Tokenizer.from_str(json.dumps(config))
    for text in [
        "one, two",
        "one, two",
        "three!",
        "one, two",
        "x" * 23 + "a",
        "x" * 23 + "b",
    ]:
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
            *tokenizer.encode(text).ids,
            0,
        ]


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    keys = np.column_stack([np.arange(count) // 2 * 4096, np.arange(count) % 2]).astype(
        np.uint64
    )
    index = PerfectHash.build(keys)
    assert (
        sorted(index.slots(keys)) == list(range(count))
        and index.bitmap.nbytes * 8 <= 3.5 * count + 128
    )
    assert (
        index.slots(np.arange(100_000, dtype=np.uint64).reshape(-1, 2) + np.uint64(9))
        == -1
    ).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_sample_documents_round_trip_in_order(spark, many_partitions):
    expected, offset = [], 0
    for doc_id, text in collect_sorted_rows(
        read_sample_table(spark, "documents"), "doc_id", "text"
    ):
        ids = np.array(encode_with_reference(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(
            queries.token_store_round_trip(spark, get_data_dir("sf0.01"))
        )
        == expected
    )


def test_shards_store_raw_ids_and_support_lookup_without_spark_job(
    spark, tmp_path, many_partitions
):
    rows = [(number * 7, f"text number {number}") for number in range(200)]
    store_dir = tmp_path / "a store [1]"
    TokenStore.write(
        create_corpus_df(spark, rows[::-1]),
        str(store_dir),
        get_tokenizer_path(WORD_BPE),
        70_000,
        keys_per_part=30,
    )
    # Simulate an orphaned shard left by a task whose executor was lost. The bytes are synthetic.
    (store_dir / "tokens-00000000-999999.bin").write_bytes(b"\xff" * 9)

    store = TokenStore.open(spark, str(store_dir))
    token_ids = np.concatenate(
        [np.fromfile(store_dir / name, "<u4") for name in store.shards]
    )
    assert len(store.shards) > 1 and token_ids.tolist() == [
        i for _, t in rows for i in encode_with_reference(t, end_id=70_000)
    ]
    assert all(
        store.get(doc_id).tolist() == encode_with_reference(text, end_id=70_000)
        for doc_id, text in rows
    )
    assert (
        store.get(1) is None
        and store.get(7, copy=1) is None
        and store.get(None) is None
    )
    assert collect_sorted_rows(
        store.read(spark.range(16).toDF("doc_id")), "doc_id"
    ) == [(0,), (7,), (14,)]
    with pytest.raises(FileExistsError):
        TokenStore.write(
            create_corpus_df(spark, rows),
            str(store_dir),
            get_tokenizer_path(WORD_BPE),
            1,
        )
    (store_dir / store.shards[0]).write_bytes(b"")
    with pytest.raises(OSError, match="shorter"):
        store.get(0)


def test_handles_edge_case_rows(spark, tmp_path, many_partitions):
    docs_df = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    store = TokenStore.write(
        docs_df, f"{tmp_path}/odd", get_tokenizer_path(WORD_BPE), 1, keys_per_part=1
    )
    rows = collect_sorted_rows(store.read(store.keys(spark)))
    actual = [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, *_, ids in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, encode_with_reference(text)) for doc_id, text in make_edge_case_rows()
    )
    assert [row[2] for row in rows] == np.cumsum(
        [0, *(row[3] for row in rows[:-1])]
    ).tolist()
    assert store.get(None, copy=1) is not None

    empty_store = TokenStore.write(
        docs_df.limit(0), f"{tmp_path}/empty", get_tokenizer_path(WORD_BPE), 1
    )
    assert (
        empty_store.read(empty_store.keys(spark)).count() == 0
        and empty_store.get(1) is None
    )
