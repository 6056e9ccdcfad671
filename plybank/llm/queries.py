"""Queries that run each operator with production settings on the full tables of a corpus folder."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    to_json,
)

from plybank.llm import arrays, piece_encoding
from plybank.llm.batches import map_texts
from plybank.llm.corpus import in_fold, read_table, tokenizer_file
from plybank.llm.decontamination import flag_contamination
from plybank.llm.jaccard_join import cluster_near_duplicates
from plybank.llm.language_id import identify_languages, train_language_id
from plybank.llm.lm_scoring import SubwordModel, score_documents
from plybank.llm.quality_classifier import classify_quality, train_quality_classifier
from plybank.llm.quality_rules import BASE_RULES, evaluate_quality
from plybank.llm.secret_candidates import load_dictionary_words
from plybank.llm.secret_examples import generate_starter_findings
from plybank.llm.secret_scan import (
    SecretClassifier,
    scan_secrets,
    train_secret_classifier,
)
from plybank.llm.token_files import TextEncoder, read_token_files, write_token_files
from plybank.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    folder = folder or create_scratch_folder(spark, "tokens")
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER, tokenizer_dir), by_word=True)
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, encoder, END_OF_DOCUMENT
    )
    encoded_docs = read_token_files(spark, folder)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    model = train_language_id(docs.filter("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report which item it contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, and flags for failing a base rule and passing all rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("reasons"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under the subword model, holding out 20% from training."""
    model = SubwordModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return score_documents(
        read_table(spark, data_dir, "documents"), model, in_fold(5, 1)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text; return digests of both, the token count and total span bytes."""
    codec = piece_encoding.PieceCodec(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    id_strings = pa.array(range(len(codec.model.pieces))).cast(pa.string())
    broadcast_codec = spark.sparkContext.broadcast(codec)

    def compute_digests(chunk: pa.RecordBatch) -> list:
        pieces = broadcast_codec.value.encode(chunk["text"])
        ids, bounds = arrays.from_lists(pieces.ids)
        joined_ids = pc.binary_join(arrays.to_lists(id_strings.take(ids), bounds), ",")
        span_lengths = (
            arrays.from_lists(pieces.ends)[0] - arrays.from_lists(pieces.begins)[0]
        )
        return [
            pieces.ids.value_lengths().cast(pa.int64()),
            [sha256(line.as_buffer()).hexdigest() for line in joined_ids],
            [
                sha256(text.encode()).hexdigest()
                for text in broadcast_codec.value.decode(pieces.ids)
            ],
            arrays.group_sums(span_lengths, bounds),
        ]

    output_schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, span_bytes long"
    )
    docs = read_table(spark, data_dir, "documents")
    return map_texts(
        docs,
        compute_digests,
        output_schema,
        ["doc_id"],
        max_bytes=piece_encoding.CHUNK_BYTES,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(4, 2))
    model = train_quality_classifier(docs, labels)
    return classify_quality(docs, model, keep=["doc_id", "held_out"])


def train_starter_classifier(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SecretClassifier:
    """Train a secret classifier on the starter findings, with a dictionary from the tokenizer."""
    dictionary = load_dictionary_words(tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    return train_secret_classifier(
        generate_starter_findings(spark, dictionary), dictionary
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the number of secrets detected in each document, and their spans as JSON."""
    docs = read_table(spark, data_dir, "documents")
    scan_results = scan_secrets(
        docs, train_starter_classifier(spark, tokenizer_dir), path="source"
    )
    return scan_results.select(
        "doc_id",
        (col("n_secrets") > 0).alias("has_secret"),
        "n_candidates",
        "n_secrets",
        to_json("secrets").alias("secrets"),
        sha2("redacted", 256).alias("redacted_sha256"),
    )
