"""Detect licenses using the Dice coefficient between the word bigrams of passages and license templates.

Sets of m and n bigrams can reach a coefficient t only if m * t / (2 - t) <= n <= m * (2 - t) / t. The lower bound
prunes templates that share too few bigrams with the text. The upper bound limits each window, which expands by one
distinct bigram at a time using running counts. The scan is a single pass over the documents, with no shuffle.
"""

import re
from collections import OrderedDict, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import map_batches
from liftledger.llm.license_templates import (
    COMMON_LICENSES,
    WORD,
    LicenseTemplate,
    tokenize_license_text,
)
from liftledger.llm.text import document_text

# Index matches by blocks of this many words so overlap checks take linear time on texts with many licenses.
_BLOCK_WORDS = 64

# A template's name pattern also checks this many words after the passage, in case a different version follows.
_LOOKAHEAD_WORDS = 3

_EPSILON = 1e-9
_TRAILING_PUNCTUATION = re.compile(r"[^\w\s]*")

Bigram = tuple[str, str]


class LicenseMatch(NamedTuple):
    """A detected license and the verbatim ``passage`` that matched it."""

    license: str
    dice: float
    shared_bigrams: int
    passage: str


class _CompiledTemplate(NamedTuple):
    license: str
    bigrams: frozenset[Bigram]
    ending: Bigram
    naming: re.Pattern


class _CandidateMatch(NamedTuple):
    license: str
    dice: float
    shared: int
    first_word: int
    last_word: int


@dataclass(frozen=True)
class LicenseScanner:
    """Match document passages against ``templates`` with a Dice coefficient of at least ``min_dice``.

    A passage is any sequence of consecutive words, regardless of line, sentence or paragraph boundaries. Matching
    ignores case, punctuation, comment markers, line breaks and the "licence"/"license" spelling. A passage must also
    match its template's ``naming`` pattern, so boilerplate such as "This work is licensed under the" cannot outweigh a
    different name or version. A match is suppressed when a higher-scoring match covers most of it, so each passage
    yields only its best-matching license, or all licenses tied for best.
    """

    templates: Sequence[LicenseTemplate] = COMMON_LICENSES
    min_dice: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_dice <= 1:
            raise ValueError("The least Dice coefficient must be above 0 and at most 1")

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, the primary ``license`` and its ``dice``, and all ``matches``.

        ``matches`` has one entry per detected license, with the ``passage`` that shares the most bigrams with it.
        Entries are sorted by ``shared_bigrams`` and ``dice`` descending, then by name; the first is the primary match.
        Documents with no match, including null or empty texts, get a null license and an empty ``matches`` array.
        Texts are scanned in full. Each row is processed independently, including rows with null or duplicate ids.
        Other columns are ignored, and an empty table returns an empty result.
        """

        def scan_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            yield {
                "doc_id": batch["doc_id"],
                "matches": [self.find(text) for text in batch["text"].to_pylist()],
            }

        texts_df = docs.select(
            "doc_id", F.make_valid_utf8(document_text()).alias("text")
        )
        matches_type = "array<struct<license: string, dice: double, shared_bigrams: int, passage: string>>"
        scanned_df = map_batches(
            texts_df,
            scan_batch,
            f"{docs.select('doc_id').schema.toDDL()}, matches {matches_type}",
        )
        primary = F.get("matches", 0)
        return scanned_df.select(
            "doc_id",
            primary["license"].alias("license"),
            primary["dice"].alias("dice"),
            "matches",
        )

    def find(self, text: str) -> list[LicenseMatch]:
        """Return the best match for each license in a single text, ordered as in ``scan``."""
        words = tokenize_license_text(text)
        candidates = self._candidates(words)
        matches = (
            _suppress_overlapping_matches(set(self._fits(words, candidates)))
            if candidates
            else []
        )
        best = {}
        for match in sorted(
            matches, key=lambda match: (-match.shared, -match.dice, match)
        ):
            if match.license not in best:
                best[match.license] = LicenseMatch(
                    match.license,
                    match.dice,
                    match.shared,
                    _extract_passage(text, match),
                )
        return list(best.values())

    @cached_property
    def _wordings(self) -> list[_CompiledTemplate]:
        tokenized = [
            (template, list(pairwise(tokenize_license_text(template.text))))
            for template in self.templates
        ]
        return [
            _CompiledTemplate(
                t.license, frozenset(bigrams), bigrams[-1], re.compile(t.naming)
            )
            for t, bigrams in tokenized
            if bigrams
        ]

    @cached_property
    def _wordings_with(self) -> dict[Bigram, np.ndarray]:
        inverted_index = defaultdict(list)
        for template_id, template in enumerate(self._wordings):
            for bigram in template.bigrams:
                inverted_index[bigram].append(template_id)
        return {
            bigram: np.array(template_ids)
            for bigram, template_ids in inverted_index.items()
        }

    @cached_property
    def _least_shared(self) -> np.ndarray:
        ratio = self.min_dice / (2 - self.min_dice) * (1 - _EPSILON)
        return ratio * np.array([len(template.bigrams) for template in self._wordings])

    def _candidates(self, words: list[str]) -> list[_CompiledTemplate]:
        """Return the templates that share enough bigrams with the text to potentially reach ``min_dice``."""
        postings = [
            self._wordings_with[bigram]
            for bigram in self._wordings_with.keys() & pairwise(words)
        ]
        if not postings:
            return []
        is_candidate = (
            np.bincount(np.concatenate(postings), minlength=len(self._wordings))
            >= self._least_shared
        )
        return [
            self._wordings[template_id] for template_id in np.flatnonzero(is_candidate)
        ]

    def _fits(
        self, words: list[str], candidates: list[_CompiledTemplate]
    ) -> Iterator[_CandidateMatch]:
        """Yield the best matching window from the start of each run of template bigrams.

        No other start position can produce a higher score.
        """
        normalized_text = " ".join(["", *words])
        matched_patterns = {
            pattern
            for pattern in {t.naming for t in candidates}
            if pattern.search(normalized_text)
        }
        if not (
            candidates := [
                template
                for template in candidates
                if template.naming in matched_patterns
            ]
        ):
            return
        bigrams = list(pairwise(words))
        positions = defaultdict(list)
        templates_by_start = defaultdict(list)
        wanted = frozenset().union(*[template.bigrams for template in candidates])
        for position in compress(
            range(len(bigrams)), map(wanted.__contains__, bigrams)
        ):
            positions[bigrams[position]].append(position)
        for template in candidates:
            hits = {
                position
                for bigram in template.bigrams
                for position in positions[bigram]
            }
            for position in hits:
                if position - 1 not in hits:
                    templates_by_start[position].append(template)

        # Iterate in reverse to keep distinct bigrams ordered by next occurrence, so windows never scan duplicates.
        next_positions: OrderedDict[Bigram, int] = OrderedDict()
        for first in range(len(bigrams) - 1, min(templates_by_start) - 1, -1):
            next_positions[bigrams[first]] = first
            next_positions.move_to_end(bigrams[first], last=False)
            for template in templates_by_start.get(first, ()):
                dice, n_shared, last = self._closest_window(
                    next_positions.items(), template.bigrams
                )
                if dice >= self.min_dice:
                    last_word = _extend_match_end(bigrams, last, template) + 1
                    if template.naming.search(
                        " ".join(["", *words[first : last_word + 1 + _LOOKAHEAD_WORDS]])
                    ):
                        yield _CandidateMatch(
                            template.license, dice, n_shared, first, last_word
                        )

    def _closest_window(
        self, next_positions: Iterable[tuple[Bigram, int]], wanted: frozenset
    ) -> tuple[float, int, int]:
        """Return the best window's Dice coefficient, shared bigram count and last shared bigram position."""
        best, n_shared, n_unmatched = (0.0, 0, 0), 0, 0
        for bigram, position in next_positions:
            if bigram in wanted:
                n_shared += 1
                best = max(
                    best,
                    (
                        2 * n_shared / (n_shared + n_unmatched + len(wanted)),
                        n_shared,
                        position,
                    ),
                )
            else:
                n_unmatched += 1
                if 2 * len(wanted) / (2 * len(wanted) + n_unmatched) < max(
                    best[0], self.min_dice
                ):
                    break
        return best


def _extract_passage(text: str, match: _CandidateMatch) -> str:
    first, *_, last = islice(WORD.finditer(text), match.first_word, match.last_word + 1)
    return text[first.start() : _TRAILING_PUNCTUATION.match(text, last.end()).end()]


def _extend_match_end(
    bigrams: list[Bigram], last: int, template: _CompiledTemplate
) -> int:
    """Extend a match to the template's final bigram, if it follows within the same run.

    A template may end with bigrams that also occur earlier in it. These do not affect counts but belong to the passage.
    """
    for position in range(last, min(last + len(template.bigrams), len(bigrams))):
        if bigrams[position] == template.ending:
            return position
        if bigrams[position] not in template.bigrams:
            break
    return last


def _suppress_overlapping_matches(
    matches: set[_CandidateMatch],
) -> list[_CandidateMatch]:
    """Drop matches that are more than half covered by a higher-scoring match.

    The covering match must overlap the block containing the middle word, so only that block is checked.
    """

    def is_suppressed(match: _CandidateMatch) -> bool:
        first, last = match.first_word, match.last_word
        return any(
            other.dice > match.dice
            and 2 * (min(other.last_word, last) - max(other.first_word, first))
            >= last - first
            for other in matches_by_block[(first + last) // 2 // _BLOCK_WORDS]
        )

    matches_by_block = defaultdict(list)
    for match in matches:
        for block in range(
            match.first_word // _BLOCK_WORDS, match.last_word // _BLOCK_WORDS + 1
        ):
            matches_by_block[block].append(match)
    return [match for match in matches if not is_suppressed(match)]
