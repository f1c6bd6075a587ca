"""Licence detection with a generalised suffix automaton over the words of licence templates.

The automaton accepts every substring of every template. Streaming a text through it gives the matching statistics:
for each word, the longest substring ending there that occurs in a template. Long matches that appear in the same order
in the text and in one template are chained into a span, and a span that covers enough of its template labels the text
with that licence. Names, years and reworded passages only leave gaps in a chain.

The automaton depends only on the templates and is shipped in the task closure, so no shuffle is needed. A long list of
templates is scanned in blocks of bounded size, and overlapping spans are resolved after the last block.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partsdock.llm.words import LOWER_CASE_ALPHANUMERIC, Words, slice_text_batches
from partsdock.sources.scratch import materialize

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 15
MIN_COVERAGE = 0.8
FULL_COVERAGE = 1.0
BLOCK_CHARS = 1 << 20

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation"""

# Labels and published wording of common licences: their standard notices and the usual short references to them.
# Every word of a short reference matters, so those require full coverage.
TEMPLATES = (
    ("agpl", _GNU_NOTICE.format("Affero General")),
    ("agpl", "GNU Affero General Public", FULL_COVERAGE),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    ("apache-2.0", "Apache License, Version 2.0", FULL_COVERAGE),
    ("bsd-2-clause", _BSD_TERMS),
    ("bsd-3-clause", f"{_BSD_TERMS} {_BSD_ENDORSEMENT}"),
    ("cc-by", "Creative Commons Attribution", FULL_COVERAGE),
    ("cc-by-nc", "CC BY-NC", FULL_COVERAGE),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial", FULL_COVERAGE),
    ("cc-by-nd", "CC BY-ND", FULL_COVERAGE),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives", FULL_COVERAGE),
    ("cc-by-sa", "CC BY-SA", FULL_COVERAGE),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike", FULL_COVERAGE),
    ("gpl", _GNU_NOTICE.format("General")),
    ("gpl-2.0", "GNU General Public License, version 2", FULL_COVERAGE),
    ("gpl-3.0", "GNU General Public License, version 3", FULL_COVERAGE),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("lgpl", _GNU_NOTICE.format("Lesser General")),
    ("lgpl", "GNU Lesser General Public", FULL_COVERAGE),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    ("mit", "under the MIT License", FULL_COVERAGE),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

_SPAN_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("coverage", pa.float64()),
    ]
)
_CANDIDATE_TYPE = pa.struct([*_SPAN_TYPE, ("covered", pa.int64())])
_FINDINGS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("phrases", pa.list_(_SPAN_TYPE)),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("score", pa.float64()),
    ]
)
# Intermediate schema between template blocks: rows still include the text, and spans may overlap.
_UNRESOLVED_FINDINGS_SCHEMA = _FINDINGS_SCHEMA.set(
    3, pa.field("spans", pa.list_(_CANDIDATE_TYPE))
).append(pa.field("text", pa.string()))


class Template(NamedTuple):
    """A licence label, its wording, and the fraction of its words that a span must cover (None for an exact phrase)."""

    label: str
    wording: str
    coverage: float | None


class Match(NamedTuple):
    """A run of words common to a text and a template, with exclusive end offsets `end` and `template_end`."""

    end: int
    template_end: int
    length: int


class Chain(NamedTuple):
    covered: int
    start: int
    end: int


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a set of token sequences (Blumer et al., 1985).

    A state represents the substrings that share the same end positions. `longest` is the length of its longest
    substring, and `link` is its suffix link. `ends` lists the end positions as (sequence index, end), for substrings
    that have at least `min_match` tokens or are a whole sequence.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], min_match: int):
        self.sequences = sequences
        self.needed = [min(min_match, len(sequence)) for sequence in sequences]
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for seq_idx, sequence in enumerate(sequences):
            prefix_state = 0
            for end, token in enumerate(sequence, 1):
                state = prefix_state = self.moves[prefix_state][token]
                while self.longest[state] >= self.needed[seq_idx]:
                    self.ends[state].append((seq_idx, end))
                    state = self.link[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self.longest[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def matching_statistics(
        self, tokens: Sequence[int], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, length, state) of the longest match ending at each token, if at least `min_length` long."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for position, token in enumerate(tokens):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if state := transitions[state].get(token, 0):
                length += 1
                if length >= min_length:
                    yield position, length, state

    def maximal_matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, Match]]:
        """Yield (sequence index, match) for each sufficiently long match that cannot be extended left or right."""
        for position, length, state in self.matching_statistics(
            tokens, min(filter(None, self.needed), default=1)
        ):
            lookahead = tokens[position + 1 : position + 2]
            seen = set()
            while self.ends[state]:
                for seq_idx, end in self.ends[state]:
                    extends_right = (
                        lookahead
                        and self.sequences[seq_idx][end : end + 1] == lookahead
                    )
                    if (
                        length >= self.needed[seq_idx]
                        and not extends_right
                        and (seq_idx, end) not in seen
                    ):
                        seen.add((seq_idx, end))
                        yield seq_idx, Match(position + 1, end, length)
                state = self.link[state]
                length = self.longest[state]


def chain_matches(matches: Sequence[Match], max_gap: int) -> list[Chain]:
    """Return the best chain ending at each of a template's matches, which must be sorted by end position.

    A match can follow another if it ends later in both the text and the template, and skips at most `max_gap` words of
    either. Overlapping words count once.
    """
    chains: list[Chain] = []
    for i, match in enumerate(matches):
        best = Chain(match.length, match.end - match.length, match.end)
        for j in reversed(range(i)):
            text_delta = match.end - matches[j].end
            template_delta = match.template_end - matches[j].template_end
            if text_delta - match.length > max_gap:
                break
            gain = min(match.length, text_delta, template_delta)
            if (
                gain > 0
                and template_delta - match.length <= max_gap
                and chains[j].covered + gain > best.covered
            ):
                best = Chain(chains[j].covered + gain, chains[j].start, match.end)
        chains.append(best)
    return chains


class _Scanner:
    """Matches texts against the automaton for one block of templates and converts the matches into findings."""

    def __init__(self, templates: Sequence[Template], min_match: int, max_gap: int):
        self.templates, self.max_gap = templates, max_gap
        words = Words(
            pa.array([template.wording for template in templates], pa.string()),
            LOWER_CASE_ALPHANUMERIC,
        )
        self.vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
        self.automaton = SuffixAutomaton(
            [seq.tolist() for seq in np.split(tokens, words.offsets[1:-1])], min_match
        )

    def matches(self, words: Words) -> dict[int, dict[int, list[Match]]]:
        """Return matches by text index and template index. A run of out-of-vocabulary words becomes a single -1."""
        hashes = words.hashes()
        tokens = np.searchsorted(self.vocabulary, hashes)
        in_vocab = np.flatnonzero(
            np.append(self.vocabulary, np.uint64(0))[tokens] == hashes
        )
        text_ids = words.text_of(in_vocab)
        breaks = np.flatnonzero((np.diff(in_vocab) > 1) | (np.diff(text_ids) > 0)) + 1
        stream = np.insert(tokens[in_vocab], breaks, -1).tolist()
        text_ids, positions = np.insert(text_ids, breaks, -1), np.insert(
            in_vocab - words.offsets[text_ids], breaks, -1
        )

        by_text = defaultdict(lambda: defaultdict(list))
        for seq_idx, match in self.automaton.maximal_matches(stream):
            by_text[int(text_ids[match.end - 1])][seq_idx].append(
                match._replace(end=int(positions[match.end - 1]) + 1)
            )
        return by_text

    def add_findings(
        self, row: dict, matches_by_template: dict[int, list[Match]]
    ) -> None:
        def make_span(start: int, end: int, covered: int) -> dict:
            return dict(
                zip(
                    _CANDIDATE_TYPE.names,
                    (label, start, end - 1, covered / size, covered),
                )
            )

        for template_idx, matches in matches_by_template.items():
            (label, _, min_coverage), size = self.templates[template_idx], len(
                self.automaton.sequences[template_idx]
            )
            if min_coverage is None:
                row["phrases"] += [
                    make_span(m.end - size, m.end, size)
                    for m in matches
                    if m.length == size
                ]
                continue
            for covered, start, end in chain_matches(matches, self.max_gap):
                row["score"] = max(row["score"], covered / size)
                if covered / size >= min_coverage:
                    row["spans"].append(make_span(start, end, covered))


def _resolve_overlaps(row: dict) -> dict:
    """Among overlapping spans, keep only the one that covers the most words, since licences share wording."""
    position_key = itemgetter("first_word", "label")
    spans = []
    occupied = np.zeros(row["n_words"] if row["spans"] else 0, bool)
    for span in sorted(
        row["spans"],
        key=lambda span: (-span["covered"], -span["coverage"], position_key(span)),
    ):
        if not (
            span_mask := occupied[span["first_word"] : span["last_word"] + 1]
        ).any():
            span_mask[:] = True
            spans.append(span)
    findings = {
        "phrases": sorted(row["phrases"], key=position_key),
        "spans": sorted(spans, key=position_key),
    }
    return row | findings | {"score": 1.0 if row["phrases"] else row["score"]}


def _scan(
    batches: Iterable[pa.RecordBatch], scanner: _Scanner, is_last: bool
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        words = Words(docs["text"], LOWER_CASE_ALPHANUMERIC)
        input_rows = (docs.drop_columns("text") if is_last else docs).to_pylist()
        rows = [
            {"n_words": n_words, "phrases": [], "spans": [], "score": 0.0} | row
            for row, n_words in zip(input_rows, words.counts.tolist())
        ]
        for text_idx, matches in scanner.matches(words).items():
            scanner.add_findings(rows[text_idx], matches)
        rows, schema = (
            (list(map(_resolve_overlaps, rows)), _FINDINGS_SCHEMA)
            if is_last
            else (rows, _UNRESOLVED_FINDINGS_SCHEMA)
        )
        yield pa.RecordBatch.from_pylist(rows, schema)


def scan_licences(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str] | tuple[str, str, float]] = TEMPLATES,
    min_match: int = MIN_MATCH_WORDS,
    max_gap: int = MAX_GAP_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_signs: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `n_words`, the matched `phrases` and template `spans`, and a `score` per row of `docs` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Findings are lists of
    (label, first_word, last_word, coverage) in text order, with zero-based word positions. `phrases` has every
    occurrence of every phrase. `spans` has the chains that meet the coverage threshold of a template (label, wording):
    its optional third element, or else `min_coverage`. Ties between overlapping spans that cover the same number of
    words are broken by shorter template, then earlier start, then label. `score` is the highest coverage of any chain,
    even one below the threshold, or 1 if a phrase matches. There may be any number of templates; every `block_signs`
    characters of template text cost one scan.

    Each row is scanned independently and without truncation: duplicate rows give duplicate results and null ids are
    passed through. Null and empty texts have no words, no findings and score 0. Other columns are ignored, and empty
    input gives an empty result.
    """
    patterns = [Template(*phrase, None) for phrase in phrases]
    patterns += [
        Template(label, wording, *(override or [min_coverage]))
        for label, wording, *override in templates
    ]
    end_offsets = accumulate(len(template.wording) for template in patterns)
    blocks = [
        list(block)
        for _, block in groupby(patterns, lambda _: next(end_offsets) // block_signs)
    ] or [[]]

    def scan_block(df: DataFrame, block: list[Template], is_last: bool) -> DataFrame:
        scan = partial(
            _scan, scanner=_Scanner(block, min_match, max_gap), is_last=is_last
        )
        return df.mapInArrow(
            scan,
            from_arrow_schema(
                _FINDINGS_SCHEMA if is_last else _UNRESOLVED_FINDINGS_SCHEMA
            ),
        )

    df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for block in blocks[:-1]:
        df = materialize(scan_block(df, block, is_last=False))
    return scan_block(df, blocks[-1], is_last=True)


def scan_document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels, from both exact phrase matches and template matches."""
    findings = scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return findings.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.array_sort(F.array_union("phrases.label", "spans.label")), ","
        ).alias("labels"),
        "score",
    )
