"""Ready-made corpus queries. Each takes a session and a folder with ``documents.parquet`` and reads all of it.

They apply the operators with the settings below, and report counts and digests in place of whole texts.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.columns import constant
from liftledger.llm.collocations import CollocationMiner
from liftledger.llm.exact_dedup import ExactDedup
from liftledger.llm.language_model import LanguageModel
from liftledger.llm.license_scan import LicenseScanner
from liftledger.llm.mixing import Curriculum
from liftledger.llm.packing import SequencePacker
from liftledger.llm.quality_classifier import QualityClassifier
from liftledger.llm.quality_rules import QualityRules
from liftledger.llm.secret_scan import DEFAULT_SECRET_RULES, SecretScanner
from liftledger.llm.simhash import SimHashDedup
from liftledger.llm.suffix_dedup import SuffixArrayDedup
from liftledger.operators.ranking import with_preceding_total

EXACT_DEDUP = ExactDedup()
NEAR_DEDUP = SimHashDedup(shingle_words=3, max_distance=2)

PHRASE_MINER = CollocationMiner(max_words=5, min_count=100, fragment_percent=100)
PHRASES_PER_LANGUAGE = 2_000

MIN_REPEAT_BYTES = 400
QUALITY_THRESHOLD = 0.3

# Number of folds to split the documents into. One fold is held out from training.
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024

# Source weights at the start, middle and end of training, with means of 1, 2 and 3.
# Low weights decrease over time and high weights increase.
SOURCE_SCHEDULES = [[1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [2.5, 3.0, 3.5]]


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document kept from that group."""
    return EXACT_DEDUP.mark(read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    marked = NEAR_DEDUP.mark(read_documents(spark, data_dir))
    return marked.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in long repeated substrings, and a digest of the remaining bytes."""
    deduplicated = SuffixArrayDedup(MIN_REPEAT_BYTES).remove_repeats(
        read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return with_token_checksums(
        load_sequence_packer().pack(read_documents(spark, data_dir))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and the spans of all secrets, encoded or not."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter(
        "findings", lambda finding: F.size(finding.encodings) == 0
    )
    scanned = SecretScanner(DEFAULT_SECRET_RULES).scan(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *[count_findings(rule.kind) for rule in DEFAULT_SECRET_RULES],
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus, and a count-based baseline."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.train(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its first position in the mix."""
    docs = read_documents(spark, data_dir)
    return (
        build_source_curriculum(docs)
        .place(docs)
        .select(
            *("doc_id", "size", "source_size", "target"),
            (F.col("size") * F.size("positions")).alias("taken"),
            "source",
            F.get("positions", 0).alias("first_position"),
        )
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it is kept after per-source boilerplate removal."""
    return QualityRules().assess(read_documents(spark, data_dir)).drop("clean_text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a classifier trained on 80% of the labels."""
    scored = quality_classifier(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select("doc_id", is_held_out(QUALITY_FOLDS), "score", "predicted")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence, the matching passage and all detected licences."""
    scanned = LicenseScanner().scan(read_documents(spark, data_dir))
    return scanned.select(
        *("doc_id", "license", "dice"),
        F.get("matches", 0)["passage"].alias("passage"),
        F.array_join(F.sort_array("matches.license"), ",").alias("licenses"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the total word
    count for the language.
    """
    top_phrases = PHRASE_MINER.top(
        read_documents(spark, data_dir), PHRASES_PER_LANGUAGE
    ).drop("cut")
    return top_phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "language_words": "n"}
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the first of ``n_folds`` folds, assigned by CRC-32 of the id. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier for the corpus in ``data_dir`` on the rows of ``labels.parquet`` that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~is_held_out(QUALITY_FOLDS)
    )
    return QualityClassifier.fit(
        read_documents(spark, data_dir), labels, QUALITY_THRESHOLD
    )


def build_source_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with a budget equal to the corpus size.

    ``SOURCE_SCHEDULES`` are assigned round-robin to the sources, ordered by code point with nulls last.
    """
    sources, _ = with_preceding_total(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weights = constant(SOURCE_SCHEDULES, "array<array<double>>")[
        F.col("rank") % len(SOURCE_SCHEDULES)
    ]
    return Curriculum(
        sources.select("source", weights.alias("weights")),
        budget_share=1.0,
        max_epochs=3,
    )


def load_sequence_packer(tokenizer_dir: str | None = None) -> SequencePacker:
    """Create a packer for the tokenizer in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return SequencePacker(
        str(Path(directory, TOKENIZER_FILE)), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def with_token_checksums(chunks: DataFrame) -> DataFrame:
    """Replace the token ids of each packed chunk with their CRC-32 checksum."""
    return chunks.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )
