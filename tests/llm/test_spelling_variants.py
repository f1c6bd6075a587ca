"""Test spelling variant grouping against a brute-force pairwise comparison."""

from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partsdock.llm import spelling_variants
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import bag

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def group_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    parents = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def test_generated_keys_match_full_edit_neighbourhood():
    words = ["ab", "aaa", "abcde", "ééx"]
    letters = "abcdefghijklmnop"
    alphabet = spelling_variants._Alphabet.fitted(
        [(ord(letter), 1) for letter in letters + "éx"], 3
    )

    def reduce_words(words: list[str]):
        return spelling_variants._ReducedWords(
            spelling_variants._WordCodePoints(pa.array(words)), alphabet
        )

    assert set(reduce_words([letters]).symbols) == {1, 2, 3}
    generated = {
        pair
        for word_indices, keys in reduce_words(words).neighbourhoods()
        for pair in zip(word_indices, keys)
    }
    for i, word in enumerate(words):
        edits = product(range(len(word) + 1), ["", *letters], (0, 1))
        neighbours = [
            word[:pos] + letter + word[pos + num_deleted :]
            for pos, letter, num_deleted in edits
        ]
        assert {key for word_index, key in generated if word_index == i} == set(
            reduce_words(neighbours).keys
        )


@pytest.mark.parametrize(
    "alphabet_sizes, block_letters", [((8, 16, 32), 2048), ((1,), 100), ((2, 3), 10)]
)
def test_variants_match_brute_force_across_alphabet_and_block_sizes(
    spark, alphabet_sizes, block_letters
):
    rng = Random(5)
    counts = {
        "".join(rng.choices("aabcé𝒳￮", k=rng.randint(1, 7))): 2 ** rng.randrange(9)
        for _ in range(900)
    }
    vocabulary_df = spark.createDataFrame(counts.items(), VOCABULARY_SCHEMA)
    grouped_df = spelling_variants.group_variants(
        vocabulary_df, alphabet_sizes=alphabet_sizes, block_letters=block_letters
    )
    assert bag(grouped_df) == bag(group_by_brute_force(counts))


def test_alphabet_separates_frequent_letters_and_maps_the_rest_to_least_used_symbols():
    counts = {"e": 10, "t": 6, "a": 5, "𝒳": 4, "q": 3}
    alphabet = spelling_variants._Alphabet.fitted(
        [(ord(letter), n) for letter, n in counts.items()], 3
    )
    assert [alphabet.symbols[ord(letter)] for letter in counts] == [1, 2, 3, 3, 2]


def test_reduced_key_collisions_are_bounded_for_adversarial_vocabulary(spark):
    """Hashing these 40 letters to 32 symbols always merges a pair, so all 256 words built from that pair collide."""
    letters = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìí"
    words = {
        "".join(word)
        for pair in combinations(letters, 2)
        for word in product(pair, repeat=8)
    }
    vocabulary_df = spark.createDataFrame(
        pa.table({"word": sorted(words), "n": [1] * len(words)})
    )
    _, _, keys_df = spelling_variants._reduce_vocabulary(
        vocabulary_df, spelling_variants.ALPHABET_SIZES
    )
    assert keys_df.agg(F.sum(F.pow("size", 2))).first()[
        0
    ] <= spelling_variants.MAX_CROWDING * len(words)


def test_handles_saturated_prefilter_and_long_variant_chain(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "MAX_SIEVE_BITS", 6)
    counts = {"ab" * 20 + "c" * step: 2**step for step in range(40)} | {
        "swapped": 1,
        "sawpped": 9,
    }
    grouped_df = spelling_variants.group_variants(
        spark.createDataFrame(counts.items(), VOCABULARY_SCHEMA)
    )
    assert bag(grouped_df) == bag(group_by_brute_force(counts))


def test_hash_collisions_do_not_cause_false_matches(spark):
    """A Thue-Morse word and its complement have the same polynomial hash modulo 2**64, regardless of the base."""
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    )
    counts = {word: 1, complement: 5, word[1:]: 2}
    grouped_df = spelling_variants.group_variants(
        spark.createDataFrame(counts.items(), VOCABULARY_SCHEMA)
    )
    assert bag(grouped_df) == bag(group_by_brute_force(counts))


def test_handles_ties_duplicates_nulls_and_column_name_conflicts(spark):
    rows = [
        ("bat", 2),
        ("cat", 4),
        ("Bat", 1),
        ("Bat", 3),
        ("hat", 3),
        (None, 9),
        ("", 9),
        ("at", None),
        ("rat", 0),
    ]
    vocabulary_df = spark.createDataFrame(rows, VOCABULARY_SCHEMA).withColumns(
        dict.fromkeys(["key", "root", "best"], F.lit(1))
    )
    assert bag(spelling_variants.group_variants(vocabulary_df)) == bag(
        [
            ("bat", "Bat", "Bat", 2, 3, 4),
            ("cat", None, "cat", 4, 3, None),
            ("Bat", None, "Bat", 4, 3, None),
            ("hat", None, "hat", 3, 3, None),
        ]
    )


def test_group_spellings_counts_words_without_truncation(spark):
    long_word = "ab" * 100_000
    texts = [
        None,
        "",
        "twice twice",
        *["Colour,COLOUR color; four Étage"] * 3,
        f"{long_word} " * 6 + f"{long_word[1:]}.1" * 3,
    ]
    docs_df = spark.createDataFrame(
        [(None, text) for text in texts], DOCUMENTS_SCHEMA
    ).withColumn("word", F.lit("other"))
    assert bag(spelling_variants.group_spellings(docs_df)) == bag(
        [
            ("colour", None, "colour", 6, 1, None),
            ("color", "colour", "colour", 3, 1, 6),
            ("Étage", None, "Étage", 3, 0, None),
            (long_word, None, long_word, 6, 1, None),
            (long_word[1:], long_word, long_word, 3, 1, 6),
        ]
    )
    assert spelling_variants.group_spellings(docs_df.limit(0)).isEmpty()
