"""Exact deduplication with skew-resistant salted aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: within each input partition, within each (digest, salt) group, and across a
digest's salts. The full normalised content is part of the grouping key at every stage, so the digest only affects
partitioning and never determines equality. However many duplicates a text has, one row per partition enters the first
shuffle and one row per salt enters the second.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.llm.tables import join_lookup, deduplicate_by_keys, checkpoint_table
from liftledger.llm.text import document_key, document_text, without_white_space
from liftledger.operators.joins import join_skewed


def sha256_hex(content: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicate documents whose texts are identical after applying ``normalize``.

    Each duplicate group retains the document with the most code points, breaking ties by smallest ``doc_id`` (nulls
    last). Null, empty and blank texts are duplicates of each other. Of identical rows, exactly one is retained.
    Texts are compared in full regardless of length, other columns are ignored, and empty input produces an empty result.
    Neither ``digest`` nor ``salts`` affects which documents are retained.
    """

    normalize: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256_hex
    salts: int = 256

    def __post_init__(self) -> None:
        if self.salts < 1:
            raise ValueError("There must be at least one salt")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest``."""
        texts = self._texts(docs)
        groups = checkpoint_table(self.groups(docs))

        # Content is only needed again to resolve digest collisions, where several groups share one digest.
        collisions = groups.where(F.col("variant") > 0).select(
            "digest", "content", "variant"
        )
        members = checkpoint_table(
            join_lookup(texts, collisions, ["digest", "content"], "left").select(
                "digest",
                F.zeroifnull("variant").alias("variant"),
                "rank",
                F.monotonically_increasing_id().alias("row"),
            )
        )
        first_rows = members.groupBy("digest", "variant", "rank").agg(
            F.min("row").alias("kept_row")
        )
        canonical_docs = groups.join(first_rows, ["digest", "variant", "rank"]).select(
            "digest",
            "variant",
            F.col("rank.key.doc_id").alias("keep_id"),
            "group_size",
            "kept_row",
        )
        is_kept = (F.col("row") == F.col("kept_row")).alias("kept")
        joined = join_skewed(members, canonical_docs, ["digest", "variant"])
        return joined.select(
            "rank.key.doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return the deduplicated documents with all their columns."""
        return deduplicate_by_keys(
            docs, checkpoint_table(self.groups(docs).select("rank.key"))
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicate group: ``digest``, ``group_size`` and the ``rank`` of the retained document.

        ``variant`` is a 0-based index over the groups that share a digest. ``content`` is null for variant 0.
        """
        # Each partition has a single salt, so the map-side partial aggregation emits one row per distinct content.
        salted = self._texts(docs).withColumn(
            "salt", F.spark_partition_id() % self.salts
        )
        partial_groups = salted.groupBy("digest", "content", "salt").agg(
            F.min("rank").alias("rank"), F.count("*").alias("group_size")
        )
        merged_groups = (
            partial_groups.repartition("digest")
            .groupBy("digest", "content")
            .agg(F.min("rank").alias("rank"), F.sum("group_size").alias("group_size"))
        )
        variant = (
            F.row_number().over(Window.partitionBy("digest").orderBy("content")) - 1
        )
        numbered = merged_groups.withColumn("variant", variant)
        return numbered.withColumn(
            "content", F.when(F.col("variant") > 0, F.col("content"))
        )

    def _texts(self, docs: DataFrame) -> DataFrame:
        text = document_text()
        rank = F.struct(
            (-F.length(text)).alias("shortness"),
            F.isnull("doc_id").alias("has_no_id"),
            document_key().alias("key"),
        )
        normalized = docs.select(
            rank.alias("rank"), self.normalize(text).alias("content")
        )
        return normalized.withColumn("digest", self.digest(F.col("content")))
