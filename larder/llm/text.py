"""Reading text columns inside Arrow functions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

# Words of letters and digits: every byte that isn't ASCII punctuation, white space or a control
# character. The text must be in lower case, as ``bytes.lower`` leaves it (A-Z only).
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes the empty text."""
    wide = pa.types.is_large_string(column.type)
    return [x or b"" for x in column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()]


def slices(sizes: list[int], limit: int):
    """Cut a list of rows into consecutive (start, end) slices of at most ``limit`` in total size.

    A single row larger than ``limit`` gets a slice of its own.
    """
    totals = np.cumsum(sizes)
    start = before = 0
    while start < len(totals):
        end = max(start + 1, int(np.searchsorted(totals, before + limit, side="right")))
        yield start, end
        start, before = end, int(totals[end - 1])
