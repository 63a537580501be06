"""Validate and parse the raw lines of semicolon-delimited statement files.

Spark's CSV reader silently repairs stray or unclosed quotes. Statements feed a published
report, so lines are validated strictly and invalid ones are rejected with a reason.
"""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import evaluate_once
from monthcast.functions.text import DECIMAL_COMMA_NUMBER, cast_decimal_comma
from monthcast.schemas import STATEMENT_LINES, STATEMENT_RECORD

ACCEPTED = "accepted"
SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

AMOUNTS = ("produced", "projected")

# A field is either fully quoted or contains no quotes. The quantifiers are possessive because
# backtracking would overflow the stack on very long lines.
_TEXT_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
_AMOUNT_PATTERN = f'(?:{DECIMAL_COMMA_NUMBER}|"{DECIMAL_COMMA_NUMBER}"|""|)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_TEXT_PATTERN};{_TEXT_PATTERN};{_TEXT_PATTERN};{_TEXT_PATTERN};{_TEXT_PATTERN}\z"
_VALID_LINE_PATTERN = rf"\A{_TEXT_PATTERN};{_TEXT_PATTERN};{_TEXT_PATTERN};{_AMOUNT_PATTERN};{_AMOUNT_PATTERN}\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``verdict`` and its five typed fields, which are null unless accepted.

    Headers and empty lines are marked ``skipped``, lines with a misplaced quote or the wrong field
    count ``bad_shape``, and lines with an unparseable amount ``bad_number``.
    """
    text = F.col("line_text")
    verdict = (
        F.when((F.col("line_no") == 1) | (text == ""), SKIPPED)
        .when(text.rlike(_VALID_LINE_PATTERN), ACCEPTED)
        .when(text.rlike(_WELL_FORMED_LINE_PATTERN), BAD_NUMBER)
        .otherwise(BAD_SHAPE)
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(text, F.lit(";")), F.lit(f"({_TEXT_PATTERN});")
    )
    fields = F.when(text.contains('"'), quoted_fields).otherwise(F.split(text, ";"))

    def parse_field(index: int, name: str) -> Column:
        value = _unquote(f"fields[{index}]")
        return (cast_decimal_comma(value) if name in AMOUNTS else value).alias(name)

    return (
        lines.withColumn("verdict", evaluate_once(verdict))
        .withColumn(
            "fields", evaluate_once(F.when(F.col("verdict") == ACCEPTED, fields))
        )
        .select(
            *lines.columns,
            "verdict",
            *starmap(parse_field, enumerate(STATEMENT_RECORD.names)),
        )
    )


def _unquote(field: str) -> Column:
    """Unquote and unescape a well-formed field, returning null if it is empty."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""CASE WHEN {field} IN ('', '""') THEN NULL
                           WHEN startswith({field}, '"') THEN {unescaped}
                           ELSE {field} END""")


def is_rejected() -> Column:
    return F.col("verdict").isin(BAD_SHAPE, BAD_NUMBER)


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the accepted typed records with their source file and line number."""
    return validated.filter(F.col("verdict") == ACCEPTED).drop("verdict", "line_text")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected raw lines, with ``verdict`` as the rejection reason."""
    return validated.filter(is_rejected()).select(*STATEMENT_LINES.names, "verdict")
