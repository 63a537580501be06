"""Dialect options for semicolon-delimited CSV: encoding, line terminator and unescaped quotes."""

from __future__ import annotations

import codecs
import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_ENDS = {"lf": "\n", "cr": "\r"}

# A field is an optional quoted part, then an optional unquoted part that cannot start with a quote.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_UNQUOTED_TEXT = r'(?:[^";][^;]*)?'
_FIELD_PATTERN = f'(?:"({_QUOTED_TEXT})")?({_UNQUOTED_TEXT});'
_UNCLOSED_QUOTE_PATTERN = f'^(?:{_FIELD_PATTERN})*"{_QUOTED_TEXT}$'
_WELL_FORMED_FIELDS_PATTERN = f'^(?:(?:"{_QUOTED_TEXT}"|[^";]*);)*$'


@dataclass(frozen=True)
class Dialect:
    """Format options for a CSV file.

    ``encoding`` must be UTF-8 or a single-byte ASCII superset, such as ``cp1252``.
    ``line_end`` is either LF, which also covers CRLF, or CR.
    With ``stray_quotes``, only a leading quote starts a quoted field, so ``5" pipe`` is plain text.
    """

    encoding: str = "utf-8"
    line_end: str = "\n"
    stray_quotes: bool = False

    def __post_init__(self) -> None:
        if self.line_end not in LINE_ENDS.values():
            raise ValueError(
                f"lines end with a line feed or a return, got {self.line_end!r}"
            )
        if not self._is_utf8:
            _build_decoding_table(self.encoding)

    @property
    def _is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name in ("utf-8", "utf-8-sig")

    def in_utf8(self, line: Column) -> Column:
        """Transcode a line to UTF-8. Bytes undefined in the source encoding become U+FFFD."""
        if self._is_utf8:
            return line
        charmap = _build_decoding_table(self.encoding)
        latin1_overrides = {
            chr(byte): x for byte, x in enumerate(charmap) if x != chr(byte)
        }
        text = F.decode(line, "ISO-8859-1")
        if latin1_overrides:
            text = F.translate(
                text, "".join(latin1_overrides), "".join(latin1_overrides.values())
            )
        return text.cast("binary")

    def quote_effects(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each line resets the in-quotes state, and then toggles it.

        Standard quoting only toggles the state. With ``stray_quotes``, a line such as ``5" pipe``
        ends outside quotes regardless of its starting state.
        """
        if not self.stray_quotes:
            return (
                np.zeros(len(lines), bool),
                np.asarray(pc.count_substring(lines, '"')) % 2 == 1,
            )
        quote_prefixed = pc.binary_join_element_wise(b'"', lines.cast(pa.binary()), b"")
        unclosed_from_outside, unclosed_from_inside = (
            np.asarray(pc.match_substring_regex(text, _UNCLOSED_QUOTE_PATTERN))
            for text in (lines, quote_prefixed)
        )
        return unclosed_from_outside == unclosed_from_inside, unclosed_from_outside

    def regular(self, records: pa.Array) -> pa.Array:
        """Escape stray quotes if the dialect allows them. Each field must end with a separator."""
        if not self.stray_quotes:
            return records
        is_malformed = pc.invert(
            pc.match_substring_regex(records, _WELL_FORMED_FIELDS_PATTERN)
        )
        field_re = re.compile(_FIELD_PATTERN.encode())
        malformed = records.filter(is_malformed).to_pylist()
        escaped = pa.array(
            [field_re.sub(_quote_field, record) for record in malformed], records.type
        )
        return pc.replace_with_mask(records, is_malformed, escaped)


def _quote_field(field: re.Match) -> bytes:
    return b'"%b%b";' % (field[1] or b"", field[2].replace(b'"', b'""'))


def _build_decoding_table(encoding: str) -> str:
    """Return the characters for bytes 0 to 255.

    The encoding must be a single-byte ASCII superset so that a file split can start at any byte.
    """
    decoder = codecs.getincrementaldecoder(encoding)
    charmap = "".join(decoder("replace").decode(bytes([byte])) for byte in range(256))
    if len(charmap) != 256 or charmap[:128] != bytes(range(128)).decode():
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a one-byte extension of ASCII"
        )
    return charmap
