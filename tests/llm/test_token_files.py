import os
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partsdock.llm import token_files
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words

# Synthetic edge cases for word-by-word tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "~",
    "a ~ b~~c",
    "It's  THEIR café's  x\u0085y\x1cz",
    "ΟΔΟΣ ΟΔΟΣ. İ é ́e",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "日本語 😀 \x00 12345",
]
RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=5)


def vocabulary(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_rows(rows: list[tuple], tokenizer_file: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    sequences = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, sequences)
    ]


@settings(deadline=None)
@given(RUNS, st.integers(0, 2**32), st.floats(0, 1), st.floats(0, 1))
def test_encode_decode_round_trips_any_id_slice(runs, seed, fraction_a, fraction_b):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [[2**32 - 1, 0], *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    )
    encoded = token_files.encode_ids(ids.astype(np.uint32))
    start, stop = sorted([int(fraction_a * len(ids)), int(fraction_b * len(ids))])
    assert token_files.decode_ids(encoded, 0, len(ids)).tolist() == ids.tolist()
    assert (
        token_files.decode_ids(encoded, start, stop).tolist()
        == ids[start:stop].tolist()
    )


def test_encoding_bit_packs_small_ids_and_escapes_outliers():
    ids = np.full(token_files.BLOCK_IDS, 2, np.uint32)
    ids[100] = 3_000_000_000
    encoded = token_files.encode_ids(ids)
    assert encoded.escapes.tolist() == [3_000_000_000]
    assert encoded.offsets.tolist() == [[0, 0], [18, 1]]
    assert int(encoded.words[0]) == (3 << 60) + 2**60 - 1


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_full_text_tokenization_in_doc_id_order(
    spark, tmp_path, configured, name, by_word
):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size, "de")) for size in (1, 5, 600, 60_000)),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    rows += [rows[5], (None, "no id"), (2**62, "twin b"), (2**62, "twin a")]
    conflicting_cols = {
        name: F.lit("mine") for name in ("start", "part", "file", "ids")
    }
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
            conflicting_cols
        )
        token_files.write_token_files(
            docs_df, str(tmp_path), vocabulary(name), 7, by_word
        )

    # Simulate an orphaned file from a failed task attempt.
    (tmp_path / "part-000000-lost.s8b").write_bytes(b"cut off")
    actual = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert list(map(tuple, actual)) == expected_rows(rows, vocabulary(name), 7)


def test_word_cache_reuse_and_eviction_across_segments_preserve_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "SEGMENT_TEXT_BYTES", 300)
    monkeypatch.setattr(token_files, "REMEMBERED_WORD_BYTES", 1000)
    rng = Random(4)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(generate_words(rng, 40)) for _ in range(60)),
                *EDGE_CASE_TEXTS,
                "the " * 99,
                "the",
            ]
        )
    )
    token_files.write_token_files(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        str(tmp_path),
        vocabulary(),
        1,
        by_word=True,
    )
    assert spark.read.parquet(str(tmp_path / "index")).count() > 30
    actual = token_files.read_token_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == expected_rows(rows, vocabulary(), 1)


def test_handles_multi_piece_words_and_vocabulary_uri(spark, tmp_path):
    rows = [
        (1, "İstanbul, ŉ. plain words, Only. ſ 日本語. ǅ"),
        (2, "other. plain, words"),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    token_files.write_token_files(
        docs_df, str(tmp_path), f"file://{vocabulary()}", 1, by_word=True
    )
    actual = token_files.read_token_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == expected_rows(rows, vocabulary(), 1)


@pytest.mark.parametrize("doc_id", [None, 5])
def test_skewed_doc_id_is_split_across_write_tasks(spark, tmp_path, configured, doc_id):
    rng = Random(5)
    rows = [
        (doc_id, " ".join(generate_words(rng, 30, language)))
        for language in ["de", "ru"] * 100
    ]
    rows += [(doc_id, f"{'same start ' * 50}{suffix}") for suffix in "cab"] + [
        (doc_id, None),
        (9, "last"),
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        token_files.write_token_files(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
            str(tmp_path),
            vocabulary(),
            1,
        )
    assert len(list(tmp_path.glob("*.s8b"))) > 4
    actual = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert list(map(tuple, actual)) == expected_rows(rows, vocabulary(), 1)


def test_reading_truncated_file_raises(spark, tmp_path):
    token_files.write_token_files(
        spark.createDataFrame([(1, "some words")], DOCUMENTS_SCHEMA),
        str(tmp_path),
        vocabulary(),
        1,
    )
    (file,) = tmp_path.glob("*.s8b")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="no whole segment"):
        token_files.read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        token_files.write_and_verify(
            spark.createDataFrame([], DOCUMENTS_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )


def test_sample_document_checksums_match_reference(spark, sample_data):
    source_dir = str(sample_data / "sf0.001")
    rows = (
        spark.read.parquet(f"{source_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(token_files.tokenise_documents(spark, source_dir).collect()) == [
        (doc_id, start, count, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, count, ids in expected_rows(rows, vocabulary(), 1)
    ]
