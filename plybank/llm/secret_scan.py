"""Scan texts for credentials with high-recall patterns; a random forest drops false positives."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from plybank.llm.batches import map_texts
from plybank.llm.corpus import named
from plybank.llm.forest import RandomForest
from plybank.llm.secret_candidates import (
    PREFILTER_PATTERN,
    FeatureExtractor,
    Finding,
    find_candidates,
)
from plybank.llm.training import bounded_sample

REDACTED = "[SECRET]"
_FINDINGS_PER_STEP = 10_000
_OUTPUT_SCHEMA = (
    "n_candidates long, n_secrets long, "
    "secrets array<struct<start: long, end: long, kind: string, score: double>>, redacted string"
)


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest and the feature extractor it was trained with."""

    describer: FeatureExtractor
    forest: RandomForest

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the probability that each finding is a real secret."""
        return self.forest.probabilities(
            np.array(list(map(self.describer.features, findings)))
        )


def train_secret_classifier(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    seed: int = 0,
) -> SecretClassifier:
    """Train on up to `max_examples` labelled findings, with secrets capped at half of that limit.

    `findings` needs the string columns `path`, `before`, `value` and `after` (nulls are treated as
    empty) and the boolean column `is_secret`. Unlabelled rows are ignored. Raises `ValueError` if
    there are no labelled rows.
    """
    text_cols = [coalesce(name, lit("")).alias(name) for name in Finding._fields]
    labelled_df = findings.select(
        *text_cols, col("is_secret").cast("int").alias("label")
    )
    examples = bounded_sample(labelled_df, max_examples, balanced=True).collect()
    if not examples:
        raise ValueError("there are no labelled findings to learn from")
    extractor = FeatureExtractor(dictionary)
    features = np.array(
        [extractor.features(Finding(*example[:-1])) for example in examples]
    )
    labels = np.array([example.label for example in examples])
    return SecretClassifier(extractor, RandomForest.fit(features, labels, seed=seed))


def scan_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path: str | None = None,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's `n_candidates` and `n_secrets` (those scoring at least `threshold`).

    `secrets` lists their kinds, scores and character spans, never their values. `redacted` is the
    text with each secret replaced by `[SECRET]`, or null if there are none. `path` names the
    column with the document's source path; null is treated as empty. A null or empty text has no
    candidates. Overlapping secrets are merged into a single span and counted once.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        n_candidates = np.zeros(len(chunk), np.int64)
        secrets = [[] for _ in range(len(chunk))]
        candidates = _iter_chunk_candidates(chunk)
        while batch := list(islice(candidates, _FINDINGS_PER_STEP)):
            scores = broadcast_classifier.value.probabilities(
                [finding for *_, finding in batch]
            )
            for (row, start, kind, finding), score in zip(batch, scores):
                n_candidates[row] += 1
                if score >= threshold:
                    _add_span(
                        secrets[row], start, start + len(finding.value), kind, score
                    )
        redacted = [
            _redact(text.as_py(), spans) if spans else None
            for text, spans in zip(chunk["text"], secrets)
        ]
        return [n_candidates, list(map(len, secrets)), secrets, redacted]

    path_col = make_valid_utf8(named(path).cast("string")) if path else lit("")
    return map_texts(
        docs,
        scan_chunk,
        _OUTPUT_SCHEMA,
        keep,
        [coalesce(path_col, lit("")).alias("path")],
    )


def redact_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path: str | None = None,
    threshold: float = 0.5,
    length: str = "n_chars",
) -> DataFrame:
    """Replace every secret in `text` with `[SECRET]`, preserving all rows and columns of `docs`.

    The column named by `length`, if present, is recomputed for redacted rows.
    """
    path_col = (named(path) if path else lit("")).alias("path")
    packed_df = docs.select("text", path_col, struct("*").alias("row"))
    scanned_df = scan_secrets(packed_df, classifier, "path", threshold, keep=["row"])
    columns = {name: col("row")[name] for name in docs.columns}
    for name, new_col in {
        "text": col("redacted"),
        length: F.length("redacted"),
    }.items():
        if name in columns:
            columns[name] = coalesce(
                new_col.cast(docs.schema[name].dataType), columns[name]
            )
    return scanned_df.select(*columns.values()).toDF(*columns)


def _iter_chunk_candidates(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[int, int, str, Finding]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(chunk["text"], PREFILTER_PATTERN)
    ).to_pylist():
        for candidate in find_candidates(
            chunk["text"][row].as_py(), chunk["path"][row].as_py()
        ):
            yield row, *candidate


def _add_span(
    spans: list[tuple], start: int, end: int, kind: str, score: float
) -> None:
    if spans and start < spans[-1][1]:
        start, prev_end, kind, score = spans.pop()
        end = max(end, prev_end)
    spans.append((start, end, kind, score))


def _redact(text: str, spans: Sequence[tuple]) -> str:
    starts = [span[0] for span in spans]
    ends = [span[1] for span in spans]
    return REDACTED.join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
