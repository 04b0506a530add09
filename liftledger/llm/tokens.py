"""Encode text as token ids using a Hugging Face tokenizer file, without added special tokens, truncation or padding.

Plain byte-level BPE tokenizers run on ``tiktoken``, which produces the same ids several times faster because it does
not track offsets. All other tokenizers run on ``tokenizers``.
"""

import json
import os
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache, partial
from itertools import count

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Callable[[str], np.ndarray]:
    """Build a text-to-token-ids encoder from the contents of a tokenizer file. Cached per Python worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tiktoken_encoder = _build_tiktoken_encoder(tokenizer, json.loads(definition))

    def encode(text: str) -> np.ndarray:
        if tiktoken_encoder:
            # The tiktoken regex overflows its stack on about a million consecutive whitespace characters.
            with suppress(ValueError):
                return tiktoken_encoder(text)
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )

    return encode


def _build_tiktoken_encoder(
    tokenizer: Tokenizer, definition: dict
) -> Callable[[str], np.ndarray] | None:
    """Build an equivalent ``tiktoken`` encoder, or return None if the tokenizer is not compatible.

    Merging by token id is equivalent to following the merge list if ids increase along that list and each token's
    bytes merge back into that token.
    """
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            token in other
            for token in special_tokens
            for other in special_tokens
            if token != other
        )
    )
    if not is_plain_bpe:
        return None

    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ids = [vocab["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if len(vocab) != 256 + len(merge_ids) or merge_ids != sorted(merge_ids):
        return None
    if any(len(tokenizer.model.tokenize(token)) != 1 for token in vocab):
        return None

    unicode_to_byte = dict(
        zip(count(0x100), sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
    )
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    encoding = Encoding(
        "byte-level",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return partial(encoding.encode_to_numpy, allowed_special="all")
