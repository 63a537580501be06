"""Spark expressions for keyed surrogates that preserve a value's type, script, gender and format.

A format lists the allowed characters at each position, and a surrogate picks one per position.
Formats have fallback tiers for when all their surrogates are taken: tier 0 is closest to the value,
tier 1 preserves its length and script, and each later tier adds one character.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.llm.entities import DIGITS, EXACT, GIVEN_NAMES, OTHER_NAME, luhn_digit
from monthcast.llm.frames import let

# The Latin, Cyrillic and Greek scripts, each with its vowels, consonants, and the final letters
# of female and male names.
_SCRIPTS = (
    (r"\p{IsLatin}", "aeiou", "bcdfghjklmnprstvz", "a", "o"),
    (r"\p{IsCyrillic}", "аеиоуя", "бвгджзклмнпрстфхчш", "а", "й"),
    (r"\p{IsGreek}", "αεηιουω", "βγδζθκλμνξπρτφχψ", "α", "ς"),
)
_VOWEL = r"(?iu)[aeiouà-æè-ïò-öø-üаеёиоуыэюяαεηιουωάέήίόύώ]"
# Other character classes and their replacement alphabets. The first matching class applies.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    (r"\p{IsArabic}", "ابتجحدرزسشعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסעפקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周徐孙马朱胡郭"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
)
# Formats encode each IP address octet as one character, offset from this code point by its value.
_OCTET_ZERO = 0x100
_OCTETS_BY_DIGITS = [
    "".join(chr(_OCTET_ZERO + octet) for octet in octets)
    for octets in (range(1, 10), range(10, 100), range(100, 255))
]


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each known given name to the next one in its list in HMAC order, all in lowercase.

    This preserves gender and script, never maps a name to itself, and avoids collisions.
    """

    def hash_name(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), "sha256")

    mapping = {}
    for names in GIVEN_NAMES.values():
        sorted_names = sorted(map(str.lower, names), key=hash_name)
        mapping.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return mapping


def surrogate_format(
    kind: Column, value: Column, gender: Column, tier: Column
) -> Column:
    """Return the allowed characters for each position of a surrogate.

    Names alternate consonants and vowels to stay pronounceable. The final letter reflects the
    ``gender`` inferred from the name's titles, falling back to that of its original final letter.
    """
    is_name = (kind == OTHER_NAME) & (tier == 0)
    padding = F.repeat(F.regexp_extract(value, r"[\p{L}\p{N}]", 0), tier - 1)
    is_hexadecimal = kind.isin("ipv6_address", "mac_address") | value.rlike(
        "^[0-9a-fA-F]{12,}+$"
    )
    value_features = F.struct(
        is_hexadecimal.alias("is_hexadecimal"),
        F.length(value).alias("size"),
        ((gender != 0) | F.right(value, F.lit(1)).rlike(_VOWEL)).alias("ends_in_vowel"),
    )

    def get_alphabet(features: Column, character: Column, position: Column) -> Column:
        n_remaining = features["size"] - 1 - position
        is_vowel_position = features["ends_in_vowel"] == (n_remaining % 2 == 0)
        is_vowel = F.when(is_name, is_vowel_position).otherwise(character.rlike(_VOWEL))
        is_name_ending = is_name & (n_remaining == 0)

        def get_script_alphabet(
            vowels: str, consonants: str, female: str, male: str
        ) -> Column:
            return (
                F.when(tier > 0, vowels + consonants)
                .when(
                    is_name_ending & (gender != 0),
                    F.when(gender > 0, female).otherwise(male),
                )
                .when(is_name_ending & character.isin(female, male), character)
                .when(
                    is_name_ending & is_vowel,
                    vowels.replace(female, "").replace(male, ""),
                )
                .otherwise(F.when(is_vowel, vowels).otherwise(consonants))
            )

        alphabet = F.coalesce(
            F.when((position == 0) & (kind == "card"), character),
            F.when((position == 0) & character.rlike("[2-9]"), "23456789"),
            F.when(features["is_hexadecimal"] & character.rlike("[a-fA-F]"), "abcdef"),
            *(
                F.when(character.rlike(script), get_script_alphabet(*rest))
                for script, *rest in _SCRIPTS
            ),
            *(
                F.when(character.rlike(pattern), letters)
                for pattern, letters in _ALPHABETS
            ),
            character,
        )
        return let(alphabet, lambda letters: _match_case(character, letters))

    def get_octet_alphabet(octet: Column) -> Column:
        same_length_octets = F.get(F.lit(_OCTETS_BY_DIGITS), F.length(octet) - 1)
        return F.when(tier == 0, same_length_octets).otherwise(
            "".join(_OCTETS_BY_DIGITS)
        )

    payload = F.when(kind == "card", F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    characters = F.split(F.concat(payload, padding), "")
    text_format = let(
        value_features,
        lambda features: F.transform(
            characters, lambda x, i: get_alphabet(features, x, i)
        ),
    )
    ip_format = F.transform(
        F.split(F.concat(value, F.repeat(F.lit(".0"), tier - 1)), r"\."),
        get_octet_alphabet,
    )
    return F.when(kind == "ip_address", ip_format).otherwise(text_format)


def count_possible_surrogates(format_spec: Column) -> Column:
    """Return the number of surrogates a format allows, as a double."""
    return F.aggregate(
        format_spec, F.lit(1.0), lambda acc, alphabet: acc * F.length(alphabet)
    )


def surrogate_from_seed(kind: Column, format_spec: Column, seed: Column) -> Column:
    """Derive a deterministic surrogate in the given format from a secret seed."""

    def select_char(secret: Column, alphabet: Column, position: Column) -> Column:
        digest = F.sha2(F.concat(secret, position.cast("string")), 256)
        return _pick_char(
            alphabet, F.conv(F.left(digest, F.lit(7)), 16, 10).cast("long")
        )

    return _finalize_surrogate(
        kind,
        let(
            seed, lambda x: F.transform(format_spec, lambda y, i: select_char(x, y, i))
        ),
    )


def surrogate_from_index(kind: Column, format_spec: Column, index: Column) -> Column:
    """Map each ``index`` in ``[0, count_possible_surrogates)`` to a distinct surrogate."""

    def select_char(alphabet: Column, position: Column) -> Column:
        return _pick_char(
            alphabet,
            F.floor(
                index / count_possible_surrogates(F.slice(format_spec, 1, position))
            ),
        )

    return _finalize_surrogate(kind, F.transform(format_spec, select_char))


def render_surrogate(mention: Column, surrogate: Column) -> Column:
    """Apply a parsed mention's punctuation or casing to a surrogate, and restore its affixes."""
    original = mention["written"]
    characters = F.split(surrogate, "")
    punctuated = F.zip_with(
        F.split(original, r"\d"), characters, lambda a, b: F.concat_ws("", a, b)
    )
    cased = F.zip_with(F.split(original, ""), characters, _match_case)
    body = (
        F.when(mention["compared_by"] == EXACT, surrogate)
        .when(mention["compared_by"] == DIGITS, F.array_join(punctuated, ""))
        .when(original == F.upper(original), F.upper(surrogate))
        .otherwise(F.array_join(cased, ""))
    )
    iban_prefix = _with_iban_check_digits(
        mention["prefix"], mention["value"], surrogate
    )
    prefix = F.when(mention["kind"] == "iban", iban_prefix).otherwise(mention["prefix"])
    return F.concat(prefix, body, mention["suffix"])


def _match_case(model: Column, letters: Column) -> Column:
    return F.when(model.rlike(r"\p{Lu}"), F.upper(letters)).otherwise(letters)


def _pick_char(alphabet: Column, index: Column) -> Column:
    return F.substring(alphabet, (index % F.length(alphabet) + 1).cast("int"), 1)


def _finalize_surrogate(kind: Column, characters: Column) -> Column:
    """Join the characters, adding a Luhn check digit for cards and decoding IP address octets."""

    def format_value(text: Column) -> Column:
        octets = F.transform(
            F.split(text, ""), lambda x: (F.ascii(x) - _OCTET_ZERO).cast("string")
        )
        return (
            F.when(kind == "card", F.concat(text, luhn_digit(text)))
            .when(kind == "ip_address", F.array_join(octets, "."))
            .otherwise(text)
        )

    return let(F.array_join(characters, ""), format_value)


def _with_iban_check_digits(
    prefix: Column, account: Column, surrogate: Column
) -> Column:
    """Update the check digits in an IBAN prefix to preserve the IBAN's remainder modulo 97.

    Letters keep their positions, so the surrogate is valid whenever the original is.
    """

    def compute_checksum_term(digits: Column) -> Column:
        # Validation moves the four country code digits and two check digits after the account.
        return (digits.cast("decimal(38, 0)") % 97).cast("int") * 1_000_000

    checksum = (
        F.right(prefix, F.lit(2)).cast("int")
        + compute_checksum_term(account)
        - compute_checksum_term(surrogate)
    )
    return F.overlay(
        prefix, F.format_string("%02d", F.pmod(checksum - 2, F.lit(97)) + 2), 3
    )
