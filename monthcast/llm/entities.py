"""Detect personally identifiable information (PII) in text with Spark regular expressions.

A mention has an identifying value and an optional prefix and suffix that only indicate its type,
such as a country code or ``password=``. Capitalised words are treated as a person's name when they
follow a title or known given name, appear next to a cue such as "wrote to", or continue a list of
people. Once detected, these words count as mentions anywhere in the text. Initials and name
particles are treated as formatting and left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.llm.frames import let

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Ana Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Isabel Jane Jennifer "
        "Jessica Julia Katharina Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sofia "
        "Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David Henry Jacques James John Jose Joseph Juan "
        "Klaus Louis Michael Miguel Paul Pedro Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
# Honorifics in English, German, French, Spanish and Portuguese, keyed by implied gender.
FEMALE, MALE = 1, -1
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra".split(),
    MALE: "Mr Herr Monsieur Señor Sr".split(),
    None: "Dr Prof".split(),
}
# Particles allowed inside a name, and context cues that directly precede or follow a full name.
PARTICLES = "al bin da das de del der di do dos la van von".split()
PERSON_CUES_BEFORE = (
    "asked,contact,dear,met,name is,signed by,spoke to,thanked,told,written by,wrote to"
).split(",")
PERSON_CUES_AFTER = (
    "asked,died,met,replied,said,says,spoke,thanked,told,was born,wrote".split(",")
)
# Street types, which follow the street name in English and precede it in Spanish and Portuguese.
STREET_SUFFIXES = "Street St Road Rd Avenue Ave Boulevard Blvd Lane".split()
STREET_PREFIXES = "Calle Avenida Rua Travessa".split()
# Capitalised words that are never treated as part of a person's name.
NAME_STOP_WORDS = (
    "After And As At Bank But Company Corp Dear For From He If In Inc It Ltd Of On She The Then "
    "They This To Today University We When With Yesterday"
).split()
# Gendered suffixes of Russian and Greek surnames.
SURNAME_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης ας".split()


class EntityType(NamedTuple):
    """Regexes for a mention's prefix, value and suffix, and how to normalize it for comparison."""

    name: str
    prefix: str
    value: str
    suffix: str
    compared_by: str


DIGITS = "digits"
LETTERS = "letters"
EXACT = "exact"
GIVEN_NAME, OTHER_NAME = "given_name", "surname"
# Kind assigned to false positives that match an entity pattern but fail validation.
LOOKALIKE = "lookalike"


def _regex_union(*pattern_lists: Iterable[str]) -> str:
    return f"(?:{'|'.join(chain(*pattern_lists))})"


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_ANY_GIVEN_NAME = _regex_union(*GIVEN_NAMES.values())
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_CAPITALISED = rf"(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)*+{_WORD_END}"
_NAME_WORD = rf"(?=\p{{Lu}})(?!{_regex_union(NAME_STOP_WORDS, *TITLES.values())}{_WORD_END}){_CAPITALISED}"
_NEXT_NAME = rf"(?: (?:{_regex_union(PARTICLES)} |\p{{Lu}}\. ?)*+{_NAME_WORD})"
_FULL_NAME = f"{_NAME_WORD}{_NEXT_NAME}{{1,5}}+"
_TITLE = rf"(?:{_regex_union(*TITLES.values())}\.? )"
_PERSON = _regex_union(
    [
        rf"{_TITLE}{{1,3}}(?:\p{{Lu}}\. ?)*+{_NAME_WORD}{_NEXT_NAME}{{0,5}}+",
        f"(?={_CAPITALISED}{_NEXT_NAME})"
        rf"(?:(?={_ANY_GIVEN_NAME} )|(?<=\b(?i:{_regex_union(PERSON_CUES_BEFORE)}) )"
        rf"|(?={_FULL_NAME} {_regex_union(PERSON_CUES_AFTER)}\b)){_FULL_NAME}",
    ]
)
_PEOPLE = rf"(?=\p{{Lu}}){_WORD_START}{_PERSON}(?:(?:,|,? and) {_FULL_NAME})*+"
_STREET_NAME = rf"{_CAPITALISED}(?: (?:d[aeo]s? )?{_CAPITALISED}){{0,2}}"
_STREET_OPENING = rf"{_regex_union(STREET_PREFIXES)} (?:d[aeo]s? (?:la )?)?"

_PATTERN_ENTITY_TYPES = (
    EntityType(
        "email",
        "",
        r"[\p{L}\p{N}]++(?:[._%+-]++[\p{L}\p{N}]*+){0,32}+@[\p{L}\p{N}-][\p{L}\p{N}.-]*",
        r"\.\p{L}{2,}+",
        LETTERS,
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?: ?[A-Z]{4})?(?: ?\d{4}){2,6}(?: ?\d{1,4})",
        "",
        DIGITS,
    ),
    EntityType(
        "ipv6_address",
        rf"(?:2{_HEX}{{3}}|(?i:fe80)):",
        rf"(?=[\w:]{{0,35}}::|:|(?:\w{{1,4}}:){{6}})(?::?{_HEX}{{1,4}}:){{0,6}}:?{_HEX}{{1,4}}",
        "",
        LETTERS,
    ),
    EntityType("mac_address", "", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}", "", LETTERS),
    EntityType(
        "street",
        "",
        rf"\d{{1,5}} {_STREET_NAME}",
        f" {_regex_union(STREET_SUFFIXES)}",
        LETTERS,
    ),
    EntityType("street", _STREET_OPENING, rf"{_STREET_NAME},? \d{{1,5}}", "", LETTERS),
    EntityType(
        "card", "", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}", "", DIGITS
    ),
    EntityType(
        "ip_address", r"(?<!\d\.)", rf"(?:{_OCTET}\.){{3}}{_OCTET}", r"(?!\.\d)", EXACT
    ),
    EntityType(
        "national_id", "", r"\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}", "", DIGITS
    ),
    EntityType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"(?:\(\d{2,3}\) ?|\d{3}[.-])\d{3,5}[ .-]\d{4}",
        "",
        DIGITS,
    ),
    EntityType("phone", r"\+(?:\d{1,3}[ .-]|\d)", r"\d(?:[ .-]?\d){6,13}", "", DIGITS),
    EntityType(
        "secret",
        r"AKIA|ASIA|eyJ|gh[pousr]_|sk-(?:proj-)?|xox[abp]-|[Bb]earer ",
        r"(?=[\w.~+/-]{0,99}?(?:\d|\w{16}))[\w.~+/-]{15,}\w",
        "",
        EXACT,
    ),
    EntityType(
        "secret",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?"""
        r"""(?:= ?|: ?(?=\S{0,39}\d|\S{40}))["']?""",
        r"""(?=[^\s"']*?[\p{L}\p{N}])[^\s"']{5,}[^\s"'.,;)]""",
        "",
        EXACT,
    ),
)
_NAME_ENTITY_TYPES = (
    EntityType(GIVEN_NAME, "", f"(?iu:{_ANY_GIVEN_NAME})", "", LETTERS),
    EntityType(
        OTHER_NAME, "", ".{2,}?", f"(?iu:{_regex_union(SURNAME_ENDINGS)})?", LETTERS
    ),
)


def extract_person_mentions(text: Column) -> Column:
    """Extract the spans of a text that name people, joined with newlines."""
    return F.array_join(F.regexp_extract_all(text, F.lit(_PEOPLE), 0), "\n")


def extract_name_words(person_mentions: Column) -> Column:
    """Return the distinct name words from ``extract_person_mentions``, as written and uppercased."""
    return let(
        F.regexp_extract_all(person_mentions, F.lit(_WORD_START + _NAME_WORD), 0),
        lambda names: F.array_union(
            names, F.transform(names, lambda name: F.upper(name))
        ),
    )


def extract_titled_names(person_mentions: Column, gender: int) -> Column:
    """Return the given names from ``extract_person_mentions`` that follow a title of ``gender``."""
    pattern = rf"{_regex_union(TITLES[gender])}\.? {_TITLE}*+({_NAME_WORD}){_NEXT_NAME}"
    return F.array_distinct(F.regexp_extract_all(person_mentions, F.lit(pattern), 1))


def luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (2 - index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)
    return F.pmod(-total, F.lit(10)).cast("string")


def mention_pattern(names: Column) -> Column:
    """Build a regex matching every mention in a text, given its ``extract_name_words`` output."""
    entity_patterns = "|".join(
        f"(?:{t.prefix})(?:{t.value})(?:{t.suffix})" for t in _PATTERN_ENTITY_TYPES
    )
    alternatives = F.concat_ws("|", F.lit(entity_patterns), names)
    return F.concat(F.lit(f"{_WORD_START}(?:"), alternatives, F.lit(f"){_WORD_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct describing its entity type and parts.

    The fields are ``kind``, ``compared_by``, ``prefix``, ``written`` (the raw value), ``suffix`` and
    ``value`` (normalized to be equal for all spellings of an entity). Card-like digit groups that
    fail the Luhn check, such as a sequence of years, are classified as ``LOOKALIKE``. The same
    digits written without separators are always replaced.
    """

    def parse_as(entity_type: EntityType) -> Column:
        pattern = f"^({entity_type.prefix})({entity_type.value})({entity_type.suffix})$"
        prefix, raw_value, suffix = (
            F.regexp_extract(mention, pattern, group) for group in (1, 2, 3)
        )
        normalized = {
            DIGITS: F.regexp_replace(raw_value, r"\D", ""),
            LETTERS: F.lower(raw_value),
        }
        type_name = F.lit(entity_type.name)
        value = normalized.get(entity_type.compared_by, raw_value)
        if entity_type.name == "card":
            is_valid = value.endswith(luhn_digit(F.left(value, F.length(value) - 1)))
            type_name = F.when(is_valid | (value == raw_value), type_name).otherwise(
                LOOKALIKE
            )
        fields = F.struct(
            type_name.alias("kind"),
            F.lit(entity_type.compared_by).alias("compared_by"),
            prefix.alias("prefix"),
            raw_value.alias("written"),
            suffix.alias("suffix"),
            value.alias("value"),
        )
        return F.when(mention.rlike(pattern), fields)

    return F.coalesce(*map(parse_as, _PATTERN_ENTITY_TYPES + _NAME_ENTITY_TYPES))
