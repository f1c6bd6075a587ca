"""Exact Jaccard self-join on word shingles, pruned using set relations (Wang, Qin, Lin, Zhang and Chang, 2017).

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many unique shingles to match any other set.
3. In the remaining sets, keep only shingles that also occur in another set, sorted rarest first. Two similar sets must
   then share a shingle in their prefixes.
4. Group similar sets into clusters (`clan`) and split those into blocks of bounded size. In a skewed cluster of
   near-duplicates (`crowd`), the sets close to the centroid provably form a clique, so their links are counted without
   pairwise comparison. A set that shares a prefix shingle with another cluster is also replicated individually under
   that shingle's routing key (`home`). These replicas are packed or split into blocks too.
5. Join two blocks per task. Posting lists are grouped by set size and sorted by position, so a probe skips the rest of
   a group at the first entry that fails the position filter. For a set very similar to one already processed, overlaps
   are computed incrementally from the few shingles in which the two differ.
6. Emit link counts and a spanning forest from each task instead of pairs. Merge the forests into connected components.

Every filter is exact. Shingles are compared by 64-bit hashes, and sets by 128-bit digests of those hashes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock.llm.components import build_duplicate_groups
from partsdock.llm.words import (
    LOWER_CASE,
    Words,
    hash_ngrams,
    concat_ranges,
    slice_text_batches,
)
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SCREEN_MARGIN_PERCENT = 10
BLOCK_SHINGLES = 1 << 20
SET_OVERHEAD_SHINGLES = 256
HALLS_PER_BLOCK = 4

_SETS = "doc_id long, size long, digest binary, shingles array<long>"

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles,
    (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def _compute_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int, listed_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle set `size` and `digest`, with the smallest `listed_percent` of hashes as `shingles`."""
    for docs in slice_text_batches(batches):
        words = Words(docs["text"], LOWER_CASE)
        word_hashes = words.hashes()
        ngram_hashes, sets = hash_ngrams(word_hashes, width), []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= width:
                sorted_hashes = np.sort(ngram_hashes[start : stop - width + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                sets.append(hash_ngrams(word_hashes[start:stop], max(stop - start, 1)))

        prefixes = [
            shingles[: -(-len(shingles) * listed_percent // 100)] for shingles in sets
        ]
        offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "size": [len(shingles) for shingles in sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "shingles": pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
            }
        )


def _find_candidate_docs(
    texts: DataFrame, doc_digests: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the `doc_id` of every document that could match another. This prunes most of a typical corpus.

    Each set's prefix consists of its smallest hashes: as many as a match may lack, plus a margin. The prefixes of
    similar sets overlap by at least that margin, so a set is pruned if fewer of its prefix hashes occur in others.
    """
    margin = min(SCREEN_MARGIN_PERCENT, percent)
    prefix_percent = 100 - percent + margin
    singleton_counts = (
        texts.mapInArrow(
            partial(_compute_shingle_sets, width=width, listed_percent=prefix_percent),
            _SETS,
        )
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("lonely"))
    )
    prefix_length = F.floor((F.col("size") * prefix_percent + 99) / 100)
    return (
        doc_digests.groupBy("doc_id")
        .agg(F.sum(prefix_length).alias("listed"), F.min("size").alias("size"))
        .join(singleton_counts, "doc_id", "left")
        .filter(
            100 * (F.col("listed") - F.coalesce("lonely", F.lit(0)))
            >= margin * F.col("size")
        )
        .select("doc_id")
    )


def _sort_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Sort each set's `shared` shingles by ascending frequency, dropping sets with too few to match.

    Shingles unique to one set are omitted: they would sort first and never contribute to an overlap.
    """
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    # Materialize so that adaptive query execution can split the skewed join on high-frequency shingles.
    frequencies = materialize(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    return (
        postings.join(frequencies, "shingle")
        .groupBy("node")
        .agg(sorted_shingles.alias("shared"))
        .join(sets.select("node", "copies", "size"), "node")
        .filter(100 * F.size("shared").cast("long") >= percent * F.col("size"))
    )


def _partition_skewed_groups(
    keyed_sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Assign a cluster (`clan`) and `block` to the sets in skewed groups: `anchor` groups that exceed one block.

    The centroid (`centre`) of a skewed group (`crowd`) contains the shingles found in most of its sets. Each set is
    assigned to the largest group whose centroid contains its anchor. A set costs 100 per missing centroid shingle and
    `percent` per extra shingle. Two sets are linked if their combined cost is at most `100 - percent` per centroid
    shingle, so those costing at most half of that form a clique (`core`). For each clique member, `other` is the
    clique's representative node and `links` counts the rows of the other members.
    """
    load = F.size("shared") + SET_OVERHEAD_SHINGLES
    skewed_groups = prepare_for_content_join(
        keyed_sets.groupBy("anchor")
        .agg(F.count("*").alias("members"), F.sum(load).alias("load"))
        .filter(F.col("load") > block_shingles)
    )
    centroids = materialize(
        keyed_sets.join(skewed_groups, "anchor")
        .select(
            F.struct("members", "anchor").alias("crowd"),
            F.explode("shared").alias("shingle"),
        )
        .groupBy("crowd", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("crowd.members"))
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    candidate_groups = centroids.select(F.explode("centre").alias("anchor"), "crowd")
    largest_groups = prepare_for_content_join(
        candidate_groups.groupBy("anchor").agg(F.max("crowd").alias("crowd"))
    )

    centroid_size = F.size("centre").cast("long")
    overlap = F.col("common")
    cost = 100 * (centroid_size - overlap) + percent * (F.col("size") - overlap)
    members = materialize(
        keyed_sets.join(largest_groups, "anchor")
        .join(centroids, "crowd")
        .withColumn("common", F.size(F.array_intersect("shared", "centre")))
        .withColumn(
            "core",
            F.when(2 * cost <= (100 - percent) * centroid_size, F.xxhash64("crowd")),
        )
        .withColumns(
            {"clan": F.xxhash64("crowd"), "group": F.xxhash64("crowd", "core")}
        )
        .select("node", "copies", "core", "clan", "group", load.alias("load"))
    )
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("load") / block_shingles).alias("pieces"),
        F.sum("copies").alias("all_copies"),
        F.min("node").alias("other"),
    )
    return members.join(prepare_for_content_join(group_stats), "group").select(
        "node",
        "clan",
        F.xxhash64("group", F.pmod(F.xxhash64("node"), F.col("pieces"))).alias("block"),
        "core",
        "other",
        (F.col("all_copies") - F.col("copies")).alias("links"),
    )


def _prefixes(blocks: DataFrame, percent: int) -> DataFrame:
    """Explode each set into one row per prefix `shingle`, with the maximum matching set size as `largest_partner`.

    If two sets' first common shingle starts a suffix of `suffix_length` in one of them, that bounds their overlap.
    """
    prefix_length = (
        F.size("shared") - F.floor((F.col("size") * percent + 99) / 100).cast("int") + 1
    )
    suffix_length = F.col("n_shared").cast("long") - F.col("position")
    return (
        blocks.withColumns(
            {
                "n_shared": F.size("shared"),
                "prefix": F.slice("shared", 1, prefix_length),
            }
        )
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .withColumn(
            "largest_partner",
            F.floor(suffix_length * (100 + percent) / percent) - F.col("size"),
        )
    )


def _find_candidate_block_pairs(lists: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block pairs (low, high) within each cluster that may contain a link, including self-pairs.

    The smaller of two linked sets must allow a match of its own size. A clique's blocks are treated as a single unit
    (`party`), which needs no self-join.
    """
    smaller_side = lists.filter(F.col("smallest") <= F.col("largest_partner")).alias(
        "a"
    )
    clique_blocks = materialize(blocks.select("core", "block").dropna().distinct())
    return (
        smaller_side.join(lists.alias("b"), ["shingle", "clan"])
        .filter(F.col("a.smallest") <= F.col("b.largest_partner"))
        .filter(F.col("b.smallest") <= F.col("a.largest_partner"))
        .filter((F.col("a.party") != F.col("b.party")) | F.col("a.meets_itself"))
        .select(
            F.least("a.party", "b.party").alias("low"),
            F.greatest("a.party", "b.party").alias("high"),
        )
        .distinct()
        .join(clique_blocks.toDF("low", "low_piece"), "low", "left")
        .join(clique_blocks.toDF("high", "high_piece"), "high", "left")
        .select(
            F.coalesce("low_piece", "low").alias("low"),
            F.coalesce("high_piece", "high").alias("high"),
        )
    )


def _visits(prefixes: DataFrame, lists: DataFrame, block_shingles: int) -> DataFrame:
    """Route sets to cross-cluster joins: `node`, `block`, the pair (low, high) and the shingles routed there (`homed`).

    A shingle's routing key (`home`) is the smallest node hash among the sets with it in their prefix. Shingles that
    occur in mostly the same sets, such as boilerplate, therefore share a key, and each set is replicated to only a few
    keys regardless of corpus size. Small key groups are packed into buckets (`hall`), and large buckets are split into
    blocks. Within a bucket, each skewed cluster gets its own blocks, which need not be joined with each other.
    """
    min_size = F.col("smallest")
    max_match_size = F.col("largest_partner")
    size = F.col("size")
    # Materialize so that adaptive query execution can split the skewed join on high-frequency shingles.
    routing_keys = materialize(
        lists.groupBy("shingle")
        .agg(
            F.min("leader").alias("home"),
            F.min(min_size).alias("least_size"),
            F.max(max_match_size).alias("greatest_size"),
            (
                (F.min("clan") < F.max("clan")) & F.bool_or(min_size <= max_match_size)
            ).alias("may_link"),
        )
        .filter(F.col("may_link"))
    )
    set_cols = [
        "node",
        F.when(F.col("clan") != F.col("block"), F.col("clan")).alias("crowd"),
        "load",
    ]
    routes = materialize(
        prefixes.join(routing_keys, "shingle")
        .filter(
            (size <= F.col("greatest_size")) & (F.col("least_size") <= max_match_size)
        )
        .withColumn("load", F.col("n_shared") + SET_OVERHEAD_SHINGLES)
        .groupBy("home", *set_cols)
        .agg(F.collect_list("shingle").alias("homed"))
    )
    n_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        HALLS_PER_BLOCK * (routes.agg(F.sum("load")).first()[0] or 0) // block_shingles,
        n_partitions,
    )
    bucketed_sets = materialize(
        routes.groupBy(
            F.pmod(F.xxhash64("home"), F.lit(n_buckets)).alias("hall"),
            "node",
            "crowd",
            "load",
        )
        .agg(F.flatten(F.collect_list("homed")).alias("homed"))
        .withColumn("side", F.xxhash64("hall", "crowd"))
    )

    first_block = F.col("first_block")
    n_blocks = F.col("n_blocks")
    bucket_window = Window.partitionBy("hall")
    block_layout = prepare_for_content_join(
        bucketed_sets.groupBy("hall", "side")
        .agg(
            F.least(F.ceil(F.sum("load") / block_shingles), F.count("*")).alias(
                "n_blocks"
            )
        )
        .withColumn(
            "first_block",
            F.sum(n_blocks).over(bucket_window.orderBy("side")) - n_blocks,
        )
        .withColumn("last_block", F.sum(n_blocks).over(bucket_window) - 1)
    )
    block = first_block + F.pmod(F.xxhash64("node"), n_blocks)
    other_block = F.col("partner")
    block_cols = {
        "block": block,
        "low": F.least(block, other_block),
        "high": F.greatest(block, other_block),
    }
    return (
        bucketed_sets.join(block_layout, ["hall", "side"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), "last_block")))
        .filter(
            F.col("crowd").isNull()
            | (other_block < first_block)
            | (other_block >= first_block + n_blocks)
        )
        .select(
            "node",
            "homed",
            *(
                F.xxhash64("hall", column).alias(name)
                for name, column in block_cols.items()
            ),
        )
    )


class SkippingJoin:
    """In-memory similarity join between a task's probe sets and its `indexed` sets.

    Set i has `sizes[i]` shingles, and `shared[i]` is its suffix under the global shingle ordering.
    """

    def __init__(
        self, shared: pa.ListArray, sizes: np.ndarray, indexed: np.ndarray, percent: int
    ):
        encoded = shared.flatten().dictionary_encode()
        self.tokens = encoded.indices.to_numpy()
        self.n_tokens = len(encoded.dictionary)
        self.lengths = pc.list_value_length(shared).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.min_hashes = np.minimum.reduceat(shared.flatten().to_numpy(), self.starts)
        self.sizes, self.percent = sizes, percent
        self.scale = int(sizes.max()) + 1

        # Build the inverted index: one posting list per token, grouped by set size, then sorted by position.
        tokens, set_ids, suffix_lengths = self._prefixes(indexed)
        order = np.lexsort((-suffix_lengths, sizes[set_ids], tokens))
        keys = (tokens * self.scale + sizes[set_ids])[order]
        self.group_keys, self.group_starts, groups = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.entry_keys = groups * self.scale - suffix_lengths[order]
        self.entry_sets = set_ids[order]

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[
            self.starts[set_id] : self.starts[set_id] + self.lengths[set_id]
        ]

    def _prefixes(self, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix tokens, each with its set id and the length of the suffix that starts at it."""
        prefix_lengths = (
            self.lengths[sets] + self.sizes[sets] * -self.percent // 100 + 1
        )
        offsets = concat_ranges(self.starts[sets], prefix_lengths)
        set_ids = np.repeat(sets, prefix_lengths)
        return (
            self.tokens[offsets].astype(np.int64),
            set_ids,
            self.starts[set_ids] + self.lengths[set_ids] - offsets,
        )

    def candidates(self, batch: np.ndarray) -> np.ndarray:
        """Return the indexed sets that pass the prefix, size and position filters for any probe in `batch`."""
        tokens, set_ids, suffix_lengths = self._prefixes(batch)
        order = np.argsort(tokens)
        tokens, token_starts = np.unique(tokens[order], return_index=True)
        size_limits = (
            suffix_lengths * (100 + self.percent) // self.percent - self.sizes[set_ids]
        )
        min_sizes = np.minimum.reduceat(self.sizes[set_ids][order], token_starts)
        max_match_sizes = np.maximum.reduceat(size_limits[order], token_starts).clip(
            0, self.scale - 1
        )

        # Skip entire groups whose sets are too large for the probe's position.
        low = np.searchsorted(self.group_keys, tokens * self.scale)
        high = np.searchsorted(
            self.group_keys, tokens * self.scale + max_match_sizes, "right"
        )
        groups = concat_ranges(low, high - low)
        combined_sizes = (
            np.repeat(min_sizes, high - low) + self.group_keys[groups] % self.scale
        )
        min_overlaps = np.minimum(
            -(combined_sizes * -self.percent // (100 + self.percent)), self.scale
        )

        # In the remaining groups, stop at the first entry whose suffix is shorter than the required overlap.
        stops = np.searchsorted(
            self.entry_keys, groups * self.scale - min_overlaps, "right"
        )
        return np.unique(
            self.entry_sets[
                concat_ranges(
                    self.group_starts[groups], stops - self.group_starts[groups]
                )
            ]
        )

    def families(self, probes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of probes that differ from the first in their batch by less than half their tokens."""
        batch_by_token = np.full(self.n_tokens, -1)
        batch = []
        for probe in probes[
            np.lexsort((self.lengths[probes], self.min_hashes[probes]))
        ]:
            tokens = self._tokens_of(probe)
            if batch:
                n_diff = (
                    len(tokens)
                    + self.lengths[batch[0]]
                    - 2 * np.count_nonzero(batch_by_token[tokens] == batch[0])
                )
                if 2 * n_diff < len(tokens):
                    batch.append(probe)
                    continue
                yield np.array(batch)
            batch_by_token[tokens], batch = probe, [probe]
        if batch:
            yield np.array(batch)

    def overlaps(
        self, batch: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each probe's overlap with every candidate, computed in full for the first and incrementally after."""
        postings = self.tokens[
            concat_ranges(self.starts[candidates], self.lengths[candidates])
        ]
        candidate_ids = np.repeat(np.arange(len(candidates)), self.lengths[candidates])
        base = self._tokens_of(batch[0])
        in_base = np.zeros(self.n_tokens, bool)
        in_base[base] = True
        base_overlaps = np.bincount(
            candidate_ids[in_base[postings]], minlength=len(candidates)
        )
        yield base_overlaps

        order = np.argsort(postings)
        postings, candidate_ids = postings[order], candidate_ids[order]

        def count_overlaps(delta: np.ndarray) -> np.ndarray:
            bounds = zip(
                np.searchsorted(postings, delta).tolist(),
                np.searchsorted(postings, delta, "right").tolist(),
            )
            hits = [
                candidate_ids[:0],
                *(candidate_ids[start:stop] for start, stop in bounds),
            ]
            return np.bincount(np.concatenate(hits), minlength=len(candidates))

        seen_in = np.full(self.n_tokens, -1)
        for probe in batch[1:]:
            tokens = self._tokens_of(probe)
            seen_in[tokens] = probe
            yield base_overlaps + count_overlaps(
                tokens[~in_base[tokens]]
            ) - count_overlaps(base[seen_in[base] != probe])

    def links(self, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield probes with the indexed sets that meet the similarity threshold, excluding self-matches."""
        for batch in self.families(probes):
            candidates = self.candidates(batch)
            if not len(candidates):
                continue
            for probe, overlap in zip(batch, self.overlaps(batch, candidates)):
                union = self.sizes[probe] + self.sizes[candidates] - overlap
                yield probe, candidates[
                    (100 * overlap >= self.percent * union) & (candidates != probe)
                ]


class _CrossClusterJoin(SkippingJoin):
    """Similarity join restricted to pairs from different `clusters` whose first common shingle is `routed` here."""

    def __init__(
        self, clusters: np.ndarray, routed: pa.Array, shared: pa.ListArray, *others
    ):
        self.clans = clusters
        self.is_homed = pc.is_in(shared.flatten().unique(), routed).to_numpy(
            zero_copy_only=False
        )
        super().__init__(shared, *others)

    def _prefixes(self, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = super()._prefixes(sets)
        return tuple(values[self.is_homed[entries[0]]] for values in entries)

    def candidates(self, batch: np.ndarray) -> np.ndarray:
        set_ids = super().candidates(batch)
        clusters = self.clans[batch]
        return (
            set_ids[self.clans[set_ids] != clusters[0]]
            if (clusters == clusters[0]).all()
            else set_ids
        )

    def links(self, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        positions = np.full(self.n_tokens, self.scale)
        for probe, matches in super().links(probes):
            if len(matches := matches[self.clans[matches] != self.clans[probe]]):
                tokens, (match_tokens, set_ids, _) = self._tokens_of(
                    probe
                ), super()._prefixes(matches)
                positions[tokens] = np.arange(len(tokens))
                first_common = tokens[
                    np.minimum.reduceat(
                        positions[match_tokens], np.searchsorted(set_ids, matches)
                    )
                ]
                positions[tokens] = self.scale
                yield probe, matches[self.is_homed[first_common]]


def _join_blocks(low: int, high: int, table: pa.Table, percent: int) -> pa.Table:
    """Join two blocks, or self-join one, and return link counts and a spanning forest."""
    nodes, copies, sizes, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "size", "block")
    )
    routed = table["homed"].combine_chunks().flatten()
    join_factory = (
        partial(_CrossClusterJoin, table["clan"].to_numpy(), routed)
        if len(routed)
        else SkippingJoin
    )
    join = join_factory(
        table["shared"].combine_chunks(), sizes, np.flatnonzero(blocks == high), percent
    )
    link_counts = np.zeros(len(table), np.int64)
    root = np.arange(len(table))
    for probe, matches in join.links(np.flatnonzero(blocks == low)):
        link_counts[probe] += copies[matches].sum()
        if low != high:
            link_counts[matches] += copies[probe]
        if (root[matches] != root[probe]).any():
            merge_mask = np.zeros(len(table), bool)
            merge_mask[root[matches]] = True
            root[merge_mask[root]] = root[probe]
    return pa.table({"node": nodes, "other": nodes[root], "links": link_counts}).filter(
        link_counts > 0
    )


def _find_links(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Return the links between distinct sets as counts and a spanning forest (node, other, links).

    Any clustering gives the same links, but co-locating similar sets reduces cross-cluster replication. A set's
    clustering key (`anchor`) is the smallest hash in the middle of its frequency-sorted shingles, which avoids both
    document-specific edits at the start and boilerplate at the end.
    """
    n_shared = F.size("shared")
    middle = F.slice(
        "shared",
        F.floor(n_shared / 4).cast("int") + 1,
        F.ceil(n_shared / 3).cast("int"),
    )
    keyed_sets = materialize(
        _sort_shingles_by_frequency(sets, percent).withColumn(
            "anchor", F.array_min(middle)
        )
    )
    skewed_sets = prepare_for_content_join(
        _partition_skewed_groups(keyed_sets, percent, block_shingles)
    )
    key_cols = (F.coalesce(name, "anchor").alias(name) for name in ("clan", "block"))
    blocks = keyed_sets.join(skewed_sets, "node", "left").select(
        "node", "copies", "size", "shared", "core", *key_cols
    )
    prefixes = _prefixes(blocks, percent)
    postings = materialize(
        prefixes.groupBy(
            "shingle", "clan", F.coalesce("core", "block").alias("party")
        ).agg(
            (F.count_if(F.col("core").isNull()) > 1).alias("meets_itself"),
            F.min("size").alias("smallest"),
            F.max("largest_partner").alias("largest_partner"),
            F.min(F.xxhash64("node")).alias("leader"),
        )
    )

    pairs = _find_candidate_block_pairs(postings, blocks).withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    replicas = blocks.drop("block").join(
        prepare_for_content_join(_visits(prefixes, postings, block_shingles)), "node"
    )
    block_links = (
        blocks.join(prepare_for_content_join(pairs), "block")
        .unionByName(replicas, allowMissingColumns=True)
        .groupBy("low", "high")
        .applyInArrow(
            lambda key, table: _join_blocks(
                key[0].as_py(), key[1].as_py(), table, percent
            ),
            "node long, other long, links long",
        )
    )
    return block_links.unionByName(
        skewed_sets.filter(F.col("core").isNotNull()).select("node", "other", "links")
    )


def group_similar_texts(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `n_links` for each row of `docs` (doc_id, text).

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingle set contains its distinct n-grams of
    `width` words; a shorter text is a single shingle. Two rows are linked if their Jaccard similarity, as a percentage,
    is at least `percent`. `n_links` counts a row's direct links, including exact duplicates, and `component_id` is the
    smallest id in its connected component.

    Null, empty and blank texts have an empty set and no links. Long texts are never truncated. Repeated rows are
    treated as exact duplicates, each with its own output row. Rows with a null id are linked normally but never supply
    a component id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100.")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with scratch_space():
        digests = materialize(
            texts.mapInArrow(
                partial(_compute_shingle_sets, width=width, listed_percent=0), _SETS
            ).drop("shingles")
        )
        non_empty = digests.filter(F.col("size") > 0)
        distinct_sets = materialize(
            non_empty.groupBy("digest")
            .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )

        # Filling null ids with 0 is safe: ids are only used to look up texts, and the digest verifies each match.
        texts = texts.fillna({"doc_id": 0})
        candidate_ids = _find_candidate_docs(
            texts, non_empty.fillna({"doc_id": 0}), width, percent
        )
        representative_ids = distinct_sets.select(
            F.coalesce("first_id", F.lit(0)).alias("doc_id")
        )
        selected_ids = representative_ids.join(candidate_ids, "doc_id", "left_semi")
        sets = materialize(
            texts.join(prepare_for_content_join(selected_ids), "doc_id", "left_semi")
            .mapInArrow(
                partial(_compute_shingle_sets, width=width, listed_percent=100), _SETS
            )
            .dropDuplicates(["digest"])
            .join(distinct_sets, "digest")
            .select("node", "copies", "size", "shingles")
        )

        links = _find_links(sets, percent, block_shingles)
        grouped = non_empty.join(build_duplicate_groups(distinct_sets, links), "digest")
        empty = digests.filter(F.col("size") == 0).withColumns(
            {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
        )
        result = grouped.unionByName(empty).withColumnRenamed("size", "n_shingles")
        return materialize(
            result.select("doc_id", "n_shingles", "component_id", "n_links"), keep=True
        )


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each component from `group_similar_texts`.

    Rows with a null id are dropped. If several rows share a retained id, the one whose text sorts first is kept.
    """
    keep_flags = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    # Most documents are kept and have a unique id. Joining only against the exceptions avoids shuffling their texts.
    exceptions = prepare_for_content_join(
        keep_flags.filter(~F.col("stays") | (F.col("n_rows") > 1)).select(
            "doc_id", "stays"
        )
    )
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    retained = rows.join(exceptions, "doc_id", "left_anti")
    duplicate_ids = exceptions.filter(F.col("stays"))
    if not duplicate_ids.isEmpty():
        duplicates = rows.join(duplicate_ids, "doc_id", "left_semi")
        deduplicated = duplicates.groupBy("doc_id").agg(
            F.min_by("row", F.struct("row.text")).alias("row")
        )
        retained = retained.unionByName(deduplicated)
    return retained.select("row.*")


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return group_similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
