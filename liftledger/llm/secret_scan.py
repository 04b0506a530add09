"""Secret detection in plain text and in arbitrarily nested URL, Unicode, base64, hex and compressed encodings.

Each text is the root layer of a breadth-first search. Every layer is scanned, and its encoded spans are decoded and
queued as child layers until no new ones remain. Layers are deduplicated by content and source span, which breaks cycles
and merges different orderings of the same decoding steps. Findings are mapped back through their parent layers to
spans of the original text.

The scan takes a single pass and needs no shuffle. An Arrow regex prefilter selects the texts that may contain a secret
or encoded content.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm import decoders
from liftledger.llm.batches import map_batches
from liftledger.llm.text import document_text


class SecretRule(NamedTuple):
    """A regex rule that detects one kind of secret.

    Matches are leftmost and non-overlapping, and are dropped if capture group ``group`` is shorter than ``min_length``.
    The pattern must behave identically in Python's ``re`` and in RE2. Case folding applies to ASCII letters only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


DEFAULT_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Finding kind for a span that could not be fully decoded and may therefore contain a secret.
OPAQUE = "opaque"

_ENCODING_PATTERNS = (
    decoders.BASE64_RUN,
    decoders.BYTE_ESCAPE,
    decoders.CHARACTER_ESCAPE,
    decoders.CONFUSABLE_CHARACTER,
)


class SecretFinding(NamedTuple):
    """A secret's span in the original text, in code points, and the encodings applied to it, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


class _Layer(NamedTuple):
    text: str
    parent: "_Layer | None" = None
    step: decoders.DecodedLayer | None = None

    def finding(self, kind: str, start: int, end: int) -> SecretFinding:
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.step.locate(start, end)
            encodings += [layer.step.encoding] * layer.step.times
            layer = layer.parent
        return SecretFinding(kind, start, end, tuple(reversed(encodings)))


@dataclass(frozen=True)
class SecretScanner:
    """Finds matches of ``rules`` in full texts and in all content recursively decoded from them.

    Nesting depth and text length are unlimited. Only decompression is capped, to guard against decompression bombs: a
    text's streams may expand to ``max_expansion`` times its length plus ``spare_characters``. A stream that exceeds
    this budget is reported as ``opaque`` rather than treated as clean. A match may extend ``context_words`` words
    beyond a word that contains an escape sequence, as in ``token = <escaped value>``.
    """

    rules: Sequence[SecretRule] = DEFAULT_SECRET_RULES
    max_expansion: int = 64
    spare_characters: int = 2**23
    context_words: int = 2

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id`` and its ``findings``, sorted by start, rule order and end.

        Plaintext findings have empty ``encodings`` and are never removed or changed by decoding. Null and empty texts
        have no findings. Rows are scanned independently, regardless of id. Other columns are not read, and empty input
        gives an empty result.
        """
        prefilter_pattern = "|".join(
            f"(?:{pattern})"
            for pattern in (*(rule.pattern for rule in self.rules), *_ENCODING_PATTERNS)
        )

        def scan_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            flagged_texts = zip(
                batch["text"],
                pc.match_substring_regex(batch["text"], prefilter_pattern).to_pylist(),
                strict=True,
            )
            findings = [
                self.find(text.as_py()) if is_candidate else []
                for text, is_candidate in flagged_texts
            ]
            yield {"doc_id": batch["doc_id"], "findings": findings}

        texts = docs.select("doc_id", F.make_valid_utf8(document_text()).alias("text"))
        findings_type = "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
        return map_batches(
            texts,
            scan_batch,
            f"{docs.select('doc_id').schema.toDDL()}, findings {findings_type}",
        )

    def find(self, text: str) -> list[SecretFinding]:
        """Return the findings in one text, deduplicated by kind and span, keeping the one with the fewest encodings."""
        unique_findings: dict[tuple, SecretFinding] = {}
        for finding in self._unwrap(text):
            unique_findings.setdefault(finding[:3], finding)
        kind_order = [*(rule.kind for rule in self.rules), OPAQUE]
        return sorted(
            unique_findings.values(),
            key=lambda finding: (
                finding.start,
                kind_order.index(finding.kind),
                finding.end,
            ),
        )

    def _unwrap(self, text: str) -> Iterator[SecretFinding]:
        budget = self.max_expansion * len(text) + self.spare_characters
        queue = deque([_Layer(text)])
        seen = {(text, 0, len(text))}
        while queue:
            layer = queue.popleft()
            yield from self._matches(layer)
            for step in decoders.decode_once(
                layer.text, budget + 1, self.context_words
            ):
                if not step.text:
                    continue
                child = _Layer(step.text, layer, step)
                source_span = child.finding(OPAQUE, 0, len(child.text))
                if (
                    child.text == layer.text
                    or (child.text, source_span.start, source_span.end) in seen
                ):
                    continue
                is_compressed = step.encoding == decoders.COMPRESSED
                decompressed_size = (
                    len(step.text.encode(errors="surrogateescape"))
                    if is_compressed
                    else 0
                )
                if decompressed_size > budget:
                    # Failed attempts also cost time. Halving the budget leaves room for small streams while bounding
                    # the work spent on repeated decompression bombs.
                    budget //= 2
                    yield source_span
                    continue
                budget -= decompressed_size
                seen.add((child.text, source_span.start, source_span.end))
                queue.append(child)

    def _matches(self, layer: _Layer) -> Iterator[SecretFinding]:
        for rule in self.rules:
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                if len(match[rule.group]) >= rule.min_length:
                    yield layer.finding(rule.kind, *match.span())
