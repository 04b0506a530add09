"""Extract line-level features for the quality classifier: character classes, word shapes and repetition.

No feature depends on a specific word, so a model transfers between languages with space-delimited words.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftledger.llm.batches import view_as_strings, lengths_to_offsets, flatten_binary
from liftledger.llm.text import WHITE_SPACE

# ASCII character classes. Control characters and non-ASCII bytes each form one additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    WHITE_SPACE,
    ".,;:'\"()-",
    "!?",
    "|",
    "#$%&*@^~`",
    "<>[]{}/\\=+_",
)
_N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES)
                if chr(byte) in chars
            ),
            _N_CHARACTER_CLASSES - 1 - (byte < 128),
        )
        for byte in range(256)
    ]
)
_SENTENCE_TERMINATORS = list(b".!?\"'")
_SHORT_WORD_BYTES = 3

N_FEATURES = _N_CHARACTER_CLASSES + 7


class LineBatch(NamedTuple):
    """The non-blank lines of a batch of texts, in order: line counts per text, line sizes in bytes and features."""

    per_text: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> tuple[LineBatch, np.ndarray]:
    """Split UTF-8 texts into lines and return each non-blank line's features and zero-based index in its text."""
    line_lists = pc.split_pattern(view_as_strings(texts), "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank)
    text_ids = line_lists.value_parent_indices().to_numpy()[non_blank]

    data, offsets = flatten_binary(lines)
    sizes, n_lines = np.diff(offsets), len(lines)
    bin_ids = np.repeat(
        np.arange(n_lines) * _N_CHARACTER_CLASSES, sizes
    ) + _BYTE_TO_CLASS.take(data)
    class_ratios = (
        np.bincount(bin_ids, minlength=n_lines * _N_CHARACTER_CLASSES).reshape(
            n_lines, _N_CHARACTER_CLASSES
        )
        / sizes[:, None]
    )

    _, first_seen = np.unique(
        text_ids * n_lines + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = np.ones(n_lines)
    is_duplicate[first_seen] = 0
    ends_sentence = np.isin(data[offsets[1:] - 1], _SENTENCE_TERMINATORS)

    features = np.column_stack(
        [np.sqrt(class_ratios), is_duplicate, ends_sentence, *_word_features(lines)]
    )
    line_numbers = non_blank - line_lists.offsets.to_numpy()[text_ids]
    return (
        LineBatch(np.bincount(text_ids, minlength=len(texts)), sizes, features),
        line_numbers,
    )


def add_context_features(lines: LineBatch) -> np.ndarray:
    """Concatenate each line's features, their interactions with log length, and the adjacent lines' features."""
    current = np.column_stack([np.ones(len(lines.sizes)), lines.features])
    offsets = lengths_to_offsets(lines.per_text[lines.per_text > 0])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
    return np.hstack(
        [current, current * np.log1p(lines.sizes)[:, None], previous, following]
    )


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute word-level features for each line.

    Return the log of the mean word length, followed by the ratios of short words, consecutive duplicate words,
    duplicate words and duplicate bigrams to the word count.
    """
    word_lists = pc.ascii_split_whitespace(lines)
    words = word_lists.flatten()
    line_ids = word_lists.value_parent_indices().to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    lengths = pc.binary_length(words).to_numpy()
    n_words = word_lists.value_lengths().to_numpy()

    def average_per_word(
        group_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(group_ids, weights, len(lines)) / n_words

    def compute_duplicate_ratio(
        group_ids: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(group_ids << 32 | values)
        return average_per_word(keys[1:][keys[1:] == keys[:-1]] >> 32)

    bigram_ends = np.flatnonzero(line_ids[1:] == line_ids[:-1]) + 1
    bigram_ids = (
        pa.array(word_ids[bigram_ends - 1] << 32 | word_ids[bigram_ends])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return [
        np.log(average_per_word(line_ids, lengths)),
        average_per_word(line_ids, lengths <= _SHORT_WORD_BYTES),
        average_per_word(
            line_ids[bigram_ends], word_ids[bigram_ends] == word_ids[bigram_ends - 1]
        ),
        compute_duplicate_ratio(line_ids, word_ids),
        compute_duplicate_ratio(line_ids[bigram_ends], bigram_ids),
    ]
