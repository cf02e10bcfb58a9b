"""Text columns of Arrow batches, taken apart without a loop over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that one step takes from a batch at most; a longer text is a step of its own.
CHARS_PER_STEP = 4_000_000


def steps(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Position and slice of each part of a text column, so that memory stays bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHARS_PER_STEP, "right")))
        yield at, column.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, the number of each word in order, and the words per text.

    Words are runs of anything but ASCII white space; a NULL text has none.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(texts)
    sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
    flat = pc.list_flatten(split)
    coded = pc.dictionary_encode(flat.filter(pc.not_equal(flat, "")))
    return coded.dictionary, coded.indices.to_numpy(), sizes
