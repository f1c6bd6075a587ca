import re
from itertools import combinations, pairwise, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partsdock.llm import licences
from tests.llm.corpus import DOCUMENTS_SCHEMA, ascii_lower, generate_words
from tests.support import bag

TOKENS = st.lists(st.integers(0, 2), max_size=12)


def wording(label: str) -> str:
    return max(
        (
            text
            for template_label, text, *_ in licences.TEMPLATES
            if template_label == label
        ),
        key=len,
    )


def expected_phrase_findings(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase in licences.PHRASES
        for start in range(len(words))
        if phrase.startswith(words[start])
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@given(st.lists(TOKENS, max_size=4), st.lists(st.integers(0, 3), max_size=25))
def test_matching_statistics_return_longest_matching_suffixes(sequences, text):
    substrings = {
        tuple(seq[start:end])
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    }
    expected = {
        end - 1: end - start
        for end in range(len(text) + 1)
        for start in reversed(range(end))
        if tuple(text[start:end]) in substrings
    }
    actual = licences.SuffixAutomaton(sequences, 2).matching_statistics(text)
    assert {position: length for position, length, _ in actual} == expected


def test_finds_all_phrase_occurrences(spark, sample_data, tmp_path):
    edge_case_rows = [
        (None, "CC-BY cc_by\nCc BY cc"),
        (-1, None),
        (-2, ""),
        (-3, "by"),
        (-4, "cc by écc by all rights reservedé GNU General Public License, version 3"),
        (-5, "cc cc by by all all rights rights reserved"),
        (-5, "cc cc by by all all rights rights reserved"),
        (-6, "filler " * 300_000 + "All rights reserved"),
    ]
    sample_df = spark.read.parquet(
        str(sample_data / "sf0.01/documents.parquet")
    ).select("doc_id", "text")
    docs_df = sample_df.unionByName(
        spark.createDataFrame(edge_case_rows, DOCUMENTS_SCHEMA).coalesce(1)
    )
    docs_df.withColumns({"labels": F.lit(1), "spans": F.lit(2)}).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    results = licences.scan_document_licences(spark, str(tmp_path)).collect()
    assert bag(row[:6] for row in results) == bag(
        expected_phrase_findings(*row) for row in docs_df.collect()
    )
    for row in results:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1


def test_matches_are_chained_across_substituted_names_and_rewording(spark):
    filler = " ".join(generate_words(Random(7), 20, "de"))
    reworded = (
        wording("mit")
        .replace("any person", "Jo Doe or anybody else")
        .replace("merge, ", "")
    )
    texts = [
        f"{filler} {reworded} {filler}",
        wording("bsd-3-clause").replace("the copyright holder", "Example Ltd"),
        f"{wording('bsd-2-clause')} {filler} {wording('isc')}",
        " ".join(wording("mit").split()[:30]),
        "Licensed under CC BY-NC 4.0.",
        filler,
    ]
    results = sorted(
        licences.scan_licences(
            spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
        ).collect()
    )
    assert [[span.label for span in row.spans] for row in results] == [
        ["mit"],
        ["bsd-3-clause"],
        ["bsd-2-clause", "isc"],
        [],
        ["cc-by-nc"],
        [],
    ]
    assert results[0].spans[0][1:] == (
        20,
        results[0].n_words - 21,
        pytest.approx(0.96, abs=0.02),
    )
    assert (results[3].score, results[5].score) == (pytest.approx(1 / 3, abs=0.05), 0)


@given(st.lists(TOKENS, max_size=3), st.lists(st.integers(0, 3), max_size=20))
def test_maximal_matches_equal_brute_force_alignment(sequences, text):
    expected = set()
    for seq_index, seq in enumerate(sequences):
        for end, seq_end in product(range(1, len(text) + 1), range(1, len(seq) + 1)):
            length = sum(
                text[end - n : end] == seq[seq_end - n : seq_end]
                for n in range(1, min(end, seq_end) + 1)
            )
            if length >= min(2, len(seq)) and (
                end == len(text) or text[end : end + 1] != seq[seq_end : seq_end + 1]
            ):
                expected.add((seq_index, (end, seq_end, length)))
    assert sorted(
        licences.SuffixAutomaton(sequences, 2).maximal_matches(text)
    ) == sorted(expected)


@given(
    st.lists(
        st.builds(
            licences.Match, st.integers(5, 30), st.integers(5, 30), st.integers(1, 5)
        ),
        max_size=7,
    )
)
def test_match_chaining_maximises_coverage(matches):
    matches, best_coverage = sorted(set(matches)), {}
    for chain in (
        chain
        for size in range(len(matches))
        for chain in combinations(matches, size + 1)
    ):
        steps = [
            (b.end - a.end, b.template_end - a.template_end, b.length)
            for a, b in pairwise(chain)
        ]
        if all(
            0 < delta <= length + 4 for *deltas, length in steps for delta in deltas
        ):
            best_coverage[chain[-1]] = max(
                best_coverage.get(chain[-1], 0), chain[0].length + sum(map(min, steps))
            )
    assert [chain.covered for chain in licences.chain_matches(matches, 4)] == list(
        map(best_coverage.get, matches)
    )


def test_coverage_threshold_is_independent_of_template_length(spark):
    words = [f"w{i}" for i in range(10)]
    docs_df = spark.createDataFrame([(1, " ".join(words[:9]))], DOCUMENTS_SCHEMA)
    for override, min_coverage, should_match in (
        ((), 0.8, True),
        ((), 0.95, False),
        ((1.0,), 0.8, False),
        ((0.9,), 0.95, True),
    ):
        result = licences.scan_licences(
            docs_df,
            templates=[("ten", " ".join(words), *override)],
            min_coverage=min_coverage,
        ).first()
        assert (result.spans, result.score) == (
            [("ten", 0, 8, 0.9)] * should_match,
            0.9,
        )


def test_scanning_templates_in_blocks_matches_single_scan(spark):
    texts = [
        None,
        "",
        *(text for _, text, *_ in licences.TEMPLATES),
        f"{wording('mit')} CC BY-SA {wording('gpl')}",
    ]
    docs_df = spark.createDataFrame(
        [(None, text) for text in texts * 2], DOCUMENTS_SCHEMA
    ).coalesce(2)
    assert bag(licences.scan_licences(docs_df, block_signs=500)) == bag(
        licences.scan_licences(docs_df)
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        licences.scan_licences(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )
