"""Vectorized splitting of CSV records into fields using quote parity."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.sources.csv_dialect import Dialect

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _SEPARATOR = b'";'


def split_fields_expr(record: Column, dialect: Dialect = Dialect()) -> Column:
    """Apply ``split_fields`` to a column as an Arrow UDF."""

    @F.arrow_udf("array<string>")
    def split_fields_udf(records: pa.Array) -> pa.Array:
        return split_fields(records, dialect)

    return split_fields_udf(record.cast("binary"))


def split_fields(records: pa.Array, dialect: Dialect = Dialect()) -> pa.Array:
    """Split records into unquoted fields, converting empty fields to null.

    Records must end outside quotes. Unless the dialect allows stray quotes, each field must be
    fully quoted or contain no quotes; otherwise the whole record is null. A single trailing
    carriage return is stripped from each record.
    """
    records = records.cast(pa.binary())
    records = pc.if_else(
        pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
    )
    terminated = dialect.regular(pc.binary_join_element_wise(records, b"", b";"))
    record_ends = np.cumsum(pc.binary_length(terminated))
    data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[
        : record_ends.max(initial=0)
    ]

    is_quote = data == _QUOTE
    is_separator = (data == _SEPARATOR) & ~np.logical_xor.accumulate(is_quote)
    open_quotes, close_quotes = np.flatnonzero(is_quote).reshape(-1, 2).T
    is_syntax = is_quote | is_separator
    invalid_quotes = open_quotes[
        ~(is_syntax[open_quotes - 1] & is_syntax[close_quotes + 1])
    ]
    is_malformed = (
        np.bincount(
            record_ends.searchsorted(invalid_quotes, "right"), minlength=len(records)
        )
        > 0
    )

    # An escaped quote ("") parses as a closing and an opening quote. Keep the second as a literal.
    is_syntax[open_quotes[is_quote[open_quotes - 1]]] = False
    syntax_positions = np.flatnonzero(is_syntax)
    separator_indices = np.flatnonzero(is_separator[syntax_positions])
    field_offsets = np.append(
        0, syntax_positions[separator_indices] - separator_indices
    ).astype(np.int32)
    validity_bitmap = np.packbits(np.diff(field_offsets) > 0, bitorder="little")
    buffers = [
        pa.py_buffer(array)
        for array in (validity_bitmap, field_offsets, data[~is_syntax])
    ]
    fields = pa.Array.from_buffers(pa.string(), len(separator_indices), buffers)
    list_offsets = np.append(
        0, syntax_positions[separator_indices].searchsorted(record_ends)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, fields, mask=pa.array(is_malformed))
