"""Helpers for building small test corpora. All text is synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string"

_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "the ing and th er on re ed ly wh st ou".split(),
    "de": "sch ung ein ich der zu über ck pf ä ge".split(),
    "ru": "ов на ст по ж ый ра ко не ть щ".split(),
}


def generate_words(rng: Random, n_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: Random, words: Sequence[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["zzz"], [words[index], "qqq"]])
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER_CASE)


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
