"""Efficient transfer of wide feature rows to NumPy.

Serializing a value to a Python worker costs about the same regardless of its size. Most features are indicators
and small counts, so they are bit-packed into a few 64-bit words and scaled on the worker. The encoding is lossless.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.kernels.terms import BitField, unpack_terms

MAX_PACKED_RANGE = 2**31

_BITS_PER_WORD = 63


class ScaledInteger(NamedTuple):
    """The term `(column - origin) / span`, where the column holds only nulls and integers from `low` to `high`."""

    column: str
    low: int
    high: int
    origin: int
    span: float


type Term = Column | str | ScaledInteger


def pack_terms(
    terms: Sequence[Term],
) -> tuple[list[Column], Callable[[pa.RecordBatch], np.ndarray]]:
    """Return the packed columns to select and a function that decodes a batch of them into a (rows, terms) matrix."""
    real_terms, words, bit_fields, bit_offset = [], [], {}, _BITS_PER_WORD
    for index, term in enumerate(terms):
        if not isinstance(term, ScaledInteger):
            real_terms.append(term)
            continue
        null_code = term.high - term.low + 1
        if bit_offset + null_code.bit_length() > _BITS_PER_WORD:
            words, bit_offset = [*words, []], 0
        value = F.col(term.column).cast("bigint")
        words[-1].append(
            F.shiftleft(
                F.coalesce(value - term.low if term.low else value, F.lit(null_code)),
                bit_offset,
            )
        )
        bit_fields[index] = BitField(
            len(words) - 1, bit_offset, null_code, term.low - term.origin, term.span
        )
        bit_offset += null_code.bit_length()
    arrays = {
        "reals": real_terms,
        "words": [
            reduce(lambda acc, x: acc.bitwiseOR(x), word_terms) for word_terms in words
        ],
    }
    columns = [
        F.array(*values).alias(name) for name, values in arrays.items() if values
    ]
    return columns, partial(unpack_terms, width=len(terms), fields=bit_fields)
