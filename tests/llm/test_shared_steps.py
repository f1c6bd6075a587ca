"""Tests for word splitting, prefix sums and connected components."""

from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partsdock.llm.components import connected_components
from partsdock.llm.ordering import add_prefix_sums
from partsdock.llm.words import PRESERVE_CASE, Words, slice_text_batches
from tests.llm.corpus import smallest_reachable, split_words

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x00 ", max_size=40), max_size=6)


@given(TEXTS)
def test_words_match_regex_split_and_are_hashed_by_bytes(texts):
    words = Words(pa.array(texts, pa.string()), PRESERVE_CASE)
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(TEXTS)
def test_batch_slicing_preserves_texts_and_order(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for chunk in slice_text_batches([batch], 16)
        for text in chunk["text"].to_pylist()
    ] == texts


def test_prefix_sums_span_range_partitions(spark, configured):
    df = spark.range(500).withColumn("amount", F.col("id") % 7)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = (
            add_prefix_sums(df, [F.desc("id")], before=F.col("amount"))
            .orderBy(F.desc("id"))
            .collect()
        )
    assert [row.before for row in actual] == list(
        accumulate((row.amount for row in actual[:-1]), initial=0)
    )


def test_connected_components_of_path_and_star_graphs_across_blocks(spark, configured):
    rng = Random(1)
    path_nodes = rng.sample(range(-300, 300), 600)
    edges = [
        *pairwise(path_nodes),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (2000, 2000),
        (2001, 2002),
    ]
    rng.shuffle(edges)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        actual = connected_components(
            spark.createDataFrame(edges, "node long, other long"), block_links=100
        ).collect()
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert sorted(row.node for row in actual) == sorted(expected)
    assert (
        len({(row.component, expected[row.node]) for row in actual})
        == len({row.component for row in actual})
        == 4
    )
