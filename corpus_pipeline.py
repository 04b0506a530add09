"""From raw documents to packed training sequences: filter by quality, deduplicate twice, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the directory containing the corpus and its labels.
All stages except the last return the ``documents`` columns. Every stage drops extra columns regardless of their
names, preserves nulls, processes texts without truncation, and returns an empty DataFrame for empty input.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--master 'local[*]']
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.llm import queries
from liftledger.llm.stored_order import with_storage_position
from liftledger.session import build_session
from liftledger.sources.workspace import make_unique_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null, empty and blank texts are dropped. Only the text is scored, so duplicate rows are kept or dropped together.
    """
    return queries.quality_classifier(spark, sf_dir).keep_good(
        _select_document_columns(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest in each group.

    Null, empty and blank texts form one group, as do duplicate rows. Ties are broken by smallest id, nulls last.
    """
    return queries.EXACT_DEDUP.drop_copies(_select_document_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id (nulls last) in each cluster of similar SimHash fingerprints.

    Null, empty and blank texts form one cluster, as do duplicate rows.
    """
    return queries.NEAR_DEDUP.drop_near_copies(_select_document_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, and sort the documents in training order.

    Texts with no words are never sampled. A null source counts as its own source, and duplicate rows count as separate
    documents.
    """
    return _select_document_columns(
        queries.build_source_curriculum(docs).mix(_select_document_columns(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Return one row per piece, with its token ids.

    A null or empty text yields only the end token, and a long text is split into pieces that each fit in a sequence.
    A piece's ``position`` is its document's position in the stored training order, which the sequences follow.
    """
    pieces = queries.load_sequence_packer().pack(
        with_storage_position(docs), "position"
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset", "position"]
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, *position_columns, "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a new subdirectory of ``output_dir``, which the next stage reads. By default, output
    is written under the session's shared directory.
    """
    output_dir = output_dir or make_unique_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select([name for name in DOCUMENT_COLUMNS if name in docs.columns])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit or Spark's settings give",
    )
    arguments = parser.parse_args()
    run(build_session(arguments.master), arguments.data, arguments.output)
