"""Small test corpora and shared assertions. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan, table

_SYLLABLES = "an er th on re ed ing tion ble ou ç ñe ß да 語".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "rank",
        "content",
        "digest",
        "salt",
        "kept",
        "keep_id",
        "fingerprint",
        "root",
        "owner",
        "start",
    ),
    *(
        "length",
        "offset",
        "piece",
        "findings",
        "score",
        "step",
        "size",
        "target",
        "Position",
        "draw",
        "origin",
        "host",
    ),
    *(
        "words",
        "lines",
        "n_words",
        "quality",
        "license",
        "matches",
        "a.b",
        "runs",
        "collapsed_text",
        "phrase",
        "count",
    ),
    *("hash", "cut", "part", "place"),
)


def prose(seed: int, words: int = 120, lines: int = 1) -> str:
    """Generate sentences of random pseudo-words, one per line."""
    rng = random.Random(seed)

    def generate_line() -> str:
        line_words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(words // lines)
        ]
        return " ".join(line_words).capitalize() + "."

    return "\n".join(generate_line() for _ in range(lines))


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls in each column, blank and very long texts, ties and duplicates."""
    return [
        (1, prose(1), "a"),
        (2, prose(1), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\r\n\x0b\x0c", "b"),
        (6, prose(6, 60_000, 40), None),
        (7, prose(7, lines=3), "a"),
        (7, prose(7, lines=3), "a"),
        (8, prose(8), "b"),
        (8, prose(9), "b"),
        (None, prose(10), "a"),
        (None, prose(8), None),
        (-(2**63), "one\N{NO-BREAK SPACE}word", "\N{GRINNING FACE}"),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a corpus from ``(doc_id, text, source)`` rows, adding columns that could collide with an operator's own."""
    docs = table(spark, "doc_id long, text string, source string", rows)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_corpus(spark: SparkSession, texts) -> DataFrame:
    """Build a single-source corpus with sequential IDs starting at 0."""
    return documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def sort_rows(rows) -> list[tuple]:
    """Return a DataFrame's rows, or plain tuples, in a deterministic order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    ), plan
