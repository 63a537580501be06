"""Counterfactual sentence generation by identity term substitution."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

# Groups of interchangeable terms: orientation and gender identity, religion (singular and
# plural), origin, gender (singular and plural), and age and disability.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "indian",
        "mexican",
    ),
    ("woman", "man"),
    ("women", "men"),
    ("elderly", "young", "blind", "deaf", "disabled"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


def term_pattern(term_groups: Sequence[Sequence[str]]) -> str:
    """Build a regex that matches any term as a whole word, valid in both Python and Spark."""
    return rf"(?i)\b(?:{'|'.join(re.escape(term) for terms in term_groups for term in terms)})\b"


def generate_counterfactual_pairs(
    text: str, term_groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each sentence containing identity terms, paired with a copy that has them replaced.

    Replacements are chosen by hashing the sentence, so a retried task produces the same pairs.
    """
    pattern = re.compile(term_pattern(term_groups))
    alternatives = {
        term: [t for t in terms if t != term] for terms in term_groups for term in terms
    }

    def replace_term(match: re.Match) -> str:
        choices = alternatives.get(match[0].lower(), [match[0]])
        return choices[sentence_hash % len(choices)]

    for sentence in filter(pattern.search, _SENTENCE.findall(text)):
        sentence_hash = crc32(sentence.encode())
        yield sentence, pattern.sub(replace_term, sentence)
