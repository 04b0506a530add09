"""Rule-based quality filtering by cross-document line frequency, using only native DataFrame operations.

A line that appears in many documents from the same host is boilerplate, such as a menu, footer or cookie notice. These
lines are removed, and documents that are mostly boilerplate are rejected. Counting shuffles line hashes, not line text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import join_lookup, checkpoint_table
from liftledger.llm.text import (
    WORD_PATTERN,
    document_key,
    document_text,
    shifted,
    remove_chars,
    without_white_space,
    words,
)

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"

REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for per-document word statistics and per-host boilerplate detection.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are in repeated trigrams. A line is boilerplate if it appears in more than ``min_line_limit`` distinct
    documents from its host, regardless of host size. A positive ``max_line_share`` raises that limit to the given
    fraction of the host's documents, capped at ``max_line_limit``. Case, numbers and whitespace are normalised before
    lines are compared. A document is ``depleted`` if boilerplate exceeds ``max_removed_share`` of its characters.
    """

    host_column: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.0
    min_line_limit: int = 4
    max_line_limit: int = 1_000
    max_removed_share: float = 0.5

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its statistics, a ``kept`` flag and its ``clean_text``.

        The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
        an earlier line), ``n_repeat_words``, ``base_failed``, ``n_removed_lines`` and ``depleted``. Texts are shuffled
        only if ``clean_text`` is selected.

        Null and empty texts have no words and fail. Null hosts are grouped as one host. Duplicate rows count as one
        document and get identical results; rows that share only an id, or have a null id, count separately. Blank
        lines are never removed. A text of n words takes O(n log n) time. Other columns are not read, and empty input
        gives an empty result.
        """
        doc_stats = _with_document_stats(
            docs.select(
                "doc_id", document_key().alias("key"), document_text().alias("text")
            )
        )
        n_words = F.col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        depleted = F.zeroifnull("removed_chars") > self.max_removed_share * F.col(
            "n_chars"
        )
        removed_lines = F.coalesce("removed_lines", F.array())
        return doc_stats.join(self._removals(docs), "key", "left").select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            base_failed.alias("base_failed"),
            (~base_failed & ~depleted).alias("kept"),
            F.size(removed_lines).cast("long").alias("n_removed_lines"),
            depleted.alias("depleted"),
            _remove_lines(F.col("text"), removed_lines).alias("clean_text"),
        )

    def _removals(self, docs: DataFrame) -> DataFrame:
        """Return the ``key``, boilerplate line numbers and boilerplate character count of each affected document."""
        # Wrap the host in a struct to make the join key null-safe: structs with null fields compare as equal.
        host = F.struct(F.col(self.host_column).alias("name")).alias("host")
        keyed_docs = docs.select(
            host, document_key().alias("key"), document_text().alias("text")
        )
        numbered_lines = keyed_docs.select(
            "host", "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        lines = checkpoint_table(
            numbered_lines.where(F.col("line").rlike(WORD_PATTERN)).select(
                "host",
                "key",
                "number",
                F.length("line").alias("chars"),
                _normalized_line_hash(F.col("line")).alias("line_hash"),
            )
        )
        boilerplate_lines = join_lookup(
            lines,
            checkpoint_table(self._boilerplate(lines)),
            ["host", "line_hash"],
            "left_semi",
        )
        return (
            boilerplate_lines.select("key", "number", "chars")
            .distinct()
            .groupBy("key")
            .agg(
                F.collect_list("number").alias("removed_lines"),
                F.sum("chars").alias("removed_chars"),
            )
        )

    def _boilerplate(self, lines: DataFrame) -> DataFrame:
        line_doc_counts = lines.groupBy("host", "line_hash").agg(
            F.count_distinct("key").alias("documents")
        )
        frequent_lines = checkpoint_table(
            line_doc_counts.where(F.col("documents") > self.min_line_limit)
        )
        if not self.max_line_share:
            return frequent_lines.select("host", "line_hash")
        host_doc_counts = checkpoint_table(
            lines.groupBy("host").agg(F.count_distinct("key").alias("host_documents"))
        )
        limit = F.least(
            self.max_line_share * F.col("host_documents"), F.lit(self.max_line_limit)
        )
        return (
            join_lookup(frequent_lines, host_doc_counts, ["host"])
            .where(F.col("documents") > limit)
            .select("host", "line_hash")
        )


def _normalized_line_hash(line: Column) -> Column:
    single_spaced = F.regexp_replace(
        F.lower(line), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return F.xxhash64(F.regexp_replace(F.trim(single_spaced), "[0-9]+", "0"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text. ``map_zip_with`` runs in linear time, unlike an array search per line."""
    lines = F.split(text, "\n")
    lines_by_number = F.map_from_arrays(F.sequence(F.lit(0), F.size(lines) - 1), lines)
    removal_map = F.map_from_arrays(line_numbers, line_numbers)
    remaining_lines = F.map_zip_with(
        lines_by_number,
        removal_map,
        lambda _, line, removed_number: F.when(removed_number.isNull(), line),
    )
    return F.array_join(F.map_values(remaining_lines), "\n")


def _with_document_stats(docs: DataFrame) -> DataFrame:
    """Add per-document character, word, line and repetition counts."""
    text, all_words = F.col("text"), F.col("words")
    tokenized_docs = docs.withColumns(
        {
            "n_chars": F.length(text),
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    ngrams = F.arrays_zip(*shifted(all_words, REPEAT_WINDOW))
    starts = shifted(
        F.sequence(F.lit(1), F.greatest(F.size(all_words), F.lit(1))), REPEAT_WINDOW
    )[0]
    docs_with_ngrams = tokenized_docs.withColumn(
        "windows",
        F.sort_array(F.arrays_zip(ngrams.alias("words"), starts.alias("start"))),
    )
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(without_white_space(text)),
        "n_symbols": F.octet_length(text) - F.octet_length(remove_chars(text, SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(F.col("windows")),
    }
    return docs_with_ngrams.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )


def _count_repeated_ngram_words(sorted_ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. The input must be sorted so that duplicates are adjacent."""

    def positions_if_equal(left: Column, right: Column) -> Column:
        positions = [
            ngram["start"] + offset
            for ngram in (left, right)
            for offset in range(REPEAT_WINDOW)
        ]
        return F.when(left["words"] == right["words"], F.array(*positions))

    repeated_positions = F.array_compact(
        F.zip_with(*shifted(sorted_ngrams, 2), positions_if_equal)
    )
    return F.size(F.array_distinct(F.flatten(repeated_positions)))
