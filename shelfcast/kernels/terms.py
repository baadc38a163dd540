"""Restoring the numbers that `models.terms` packs for their way to a task."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.kernels.arrow import as_matrix


class BitField(NamedTuple):
    """Where a row's words hold a term's code. The term is `(code + offset) / span`, or null at `null_code`."""

    word: int
    shift: int
    null_code: int
    offset: int
    span: float


def unpack_terms(
    batch: pa.RecordBatch, width: int, fields: Mapping[int, BitField]
) -> np.ndarray:
    """Rows by terms. The places without one of the `fields` take the row's `reals` in order."""
    if not fields:
        return as_matrix(batch["reals"], width)
    terms = np.empty((width, len(batch)))
    if plain := [place for place in range(width) if place not in fields]:
        terms[plain] = as_matrix(batch["reals"], len(plain)).T
    words = as_matrix(
        batch["words"], max(field.word for field in fields.values()) + 1
    ).T.copy()
    for place, field in fields.items():
        codes = (words[field.word] >> field.shift) & (
            2 ** field.null_code.bit_length() - 1
        )
        np.divide(codes + field.offset, field.span, out=terms[place])
        if codes.max(initial=0) == field.null_code:
            terms[place, codes == field.null_code] = np.nan
    return terms.T
