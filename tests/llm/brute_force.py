"""Brute-force, single-process reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import sort_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def reference_connected_components(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_removals(rows, length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        deduped_text = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                deduped_text,
            )
        )
    return sort_rows(results)


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_scores(training_texts, rows) -> list[tuple]:
    """Return each row's ID, token count, in-vocabulary token count and smoothed unigram log10 probability."""
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    results = []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokens_of(text)]
        score = math.fsum(math.log10((count + 0.1) / total) for count in token_counts)
        results.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                pytest.approx(score),
            )
        )
    return sort_rows(results)


def reference_mixture_targets(sizes: dict) -> dict:
    """Return each source's target size, cycling weights 1, 2, 3 over sorted sources and capping upsampling at 3x."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def assert_meets_targets(rows) -> None:
    """Assert that each source meets its target, given per-document (source, size, source size, target, sampled words)."""
    sizes, sampled_words = Counter(), Counter()
    for source, size, *_, words in rows:
        sizes[source] += size
        sampled_words[source] += words
    targets = reference_mixture_targets(sizes)
    max_doc_sizes = {
        name: max(row[1] for row in rows if row[0] == name) for name in sizes
    }
    for source, size, source_size, target, words in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            words in (0, size, 2 * size, 3 * size)
            and abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_repeated_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return each repeated run's start, length and period by comparing the text with itself at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_equal = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        spans = np.flatnonzero(is_equal[1:] != is_equal[:-1]).reshape(-1, 2)
        for start, end in spans[
            spans[:, 1] - spans[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_phrase_counts(rows, max_words: int) -> Counter:
    """Count the n-grams in ``(text, lang)`` rows, keyed by language and word tuple."""
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for n in range(1, max_words + 1):
                ngrams = (
                    words[start : start + n] for start in range(len(words) - n + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(
    rows, max_words: int, min_count: int, fragment_percent: int, top_k: int
) -> list[tuple]:
    counts = reference_phrase_counts(rows, max_words)
    totals = Counter()
    scored_by_lang = defaultdict(list)
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    fragments = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * count >= fragment_percent * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - fragments:
        count = counts[lang, words]
        splits = [
            (i, counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        score, *weakest_split = min(
            (1000 * count * totals[lang] // (split[1] * split[2]), *split)
            for split in splits
        )
        scored_by_lang[lang].append(
            (" ".join(words), count, *weakest_split, totals[lang], score)
        )
    for scored in scored_by_lang.values():
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return sort_rows(
        (lang, rank, *row)
        for lang in scored_by_lang
        for rank, row in enumerate(scored_by_lang[lang][:top_k], 1)
    )
