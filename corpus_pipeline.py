"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from plybank.llm.corpus import read_table, tokenizer_file
from plybank.llm.decontamination import drop_contaminated
from plybank.llm.jaccard_join import drop_near_duplicates
from plybank.llm.piece_encoding import PieceCodec, encode_pieces
from plybank.llm.quality_rules import drop_low_quality
from plybank.llm.queries import PIECE_MODEL, train_starter_classifier
from plybank.llm.secret_scan import redact_secrets
from plybank.sources.scratch import IterationCheckpointer, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected credential with a redaction marker."""
    return redact_secrets(docs, train_starter_classifier(spark), path="source")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ids, token count and token byte spans."""
    encoded = encode_pieces(docs, PieceCodec(tokenizer_file(PIECE_MODEL)))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in the shared scratch directory, so losing an
    executor only recomputes part of one stage. A checkpoint is released once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, encode = (stage for _, stage in STAGES)
    with IterationCheckpointer() as checkpointer:
        for stage in filters:
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir))
