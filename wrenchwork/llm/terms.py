"""Words of whole texts as strings with their counts, for statistics over a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wrenchwork.llm.hashing import LOWER


def take_ranges(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The byte ranges [start, stop) as strings, A to Z in lower case."""
    sizes = stops - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    data = pa.py_buffer(np.ascontiguousarray(LOWER[values[places]]))
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), data]).cast(pa.string())
