"""The words of a slice of texts as whole numbers, inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from liftledger.llm.batches import lengths_to_offsets, unflatten_binary, flatten_binary


class WordBatch(NamedTuple):
    """Some texts' words in a row: their ``ids`` in ``distinct``, where they start, and how many each text has."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    per_text: np.ndarray


def ascii_char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Which bytes are among these ASCII characters."""
    listed = np.zeros(256, bool)
    listed[list(characters.encode("ascii"))] = True
    return listed[data]


def split_words(texts: pa.Array, separators: str) -> WordBatch:
    """The runs of bytes between ASCII ``separators``. No word reaches from one text into the next."""
    data, bounds = flatten_binary(texts)
    inside = ~ascii_char_mask(data, separators)
    goes_on = np.concatenate([[False], inside[:-1] & inside[1:], [False]])[
        : len(data) + 1
    ]
    goes_on[bounds] = False
    firsts = np.flatnonzero(inside & ~goes_on[:-1])
    lasts = np.flatnonzero(inside & ~goes_on[1:])
    coded = unflatten_binary(
        data[inside], lengths_to_offsets(lasts - firsts + 1)
    ).dictionary_encode()
    return WordBatch(
        coded.dictionary,
        coded.indices.to_numpy(),
        firsts,
        np.diff(np.searchsorted(firsts, bounds)),
    )
