"""Near-duplicate detection by SimHash: texts that share most of their shingles differ in few fingerprint bits."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from liftledger.llm.batches import per_text
from liftledger.llm.components import connected_components
from liftledger.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_pairs
from liftledger.llm.tables import deduplicate_by_keys, checkpoint_table
from liftledger.llm.text import document_key
from liftledger.operators.joins import join_skewed

_VOTE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashDedup:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Shingles are
    ASCII-lowercased n-grams of ``shingle_words`` words; a shorter text is a single shingle. Texts are not truncated.

    Null, empty and blank texts have fingerprint 0 and are linked like any other text. Duplicate rows belong to the
    same component, but a shared id alone does not link rows. Other columns are ignored, and empty input gives empty
    output. Fingerprints are deduplicated before the search, so cost is linear in the number of exact duplicates.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(
                f"A shingle needs a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
            )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's smallest id)."""
        members_df = checkpoint_table(self._members(docs))
        components_df = checkpoint_table(
            members_df.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
        )
        return join_skewed(members_df, components_df, ["root"]).select(
            "key.doc_id", "fingerprint", "component_id"
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest ``doc_id`` (nulls last) in each component, preserving all columns."""
        min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("key")
        return deduplicate_by_keys(
            docs,
            checkpoint_table(
                self._members(docs).groupBy("root").agg(min_key).select("key")
            ),
        )

    def fingerprint(self, text: bytes) -> int:
        """Compute the fingerprint of a UTF-8 text as a signed integer, matching Spark's long type."""
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)), "<u8"
        )
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * votes > len(hashes)), "little", signed=True
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``key``, ``fingerprint`` and ``root`` (its component's smallest fingerprint)."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.fingerprint(text) for text in texts.to_pylist()], pa.int64()
            )

        fingerprint = per_text(docs.sparkSession, compute_fingerprints, "long").alias(
            "fingerprint"
        )
        hashed_df = checkpoint_table(
            docs.select(document_key().alias("key"), fingerprint)
        )
        edges_df = find_hamming_pairs(
            checkpoint_table(hashed_df.select("fingerprint").distinct()),
            self.max_distance,
        )
        roots_df = checkpoint_table(
            connected_components(edges_df.toDF("node", "other")).toDF(
                "fingerprint", "root"
            )
        )
        return join_skewed(hashed_df, roots_df, ["fingerprint"], "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
