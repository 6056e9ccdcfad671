"""Apply vectorised Python functions to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from io import BytesIO
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plybank.llm.arrays import sizes_to_bounds
from plybank.llm.corpus import named, passthrough_columns, sanitised_text
from plybank.sources.files import touch
from plybank.sources.scratch import create_scratch_folder

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 10_000
_ARCHIVE_NAME = "plybank-workers.zip"


def chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` in `column`. An oversized row gets its own slice."""
    for batch in batches:
        bounds = sizes_to_bounds(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(bounds, bounds[start] + max_bytes, side="right")
                - 1
                - start
            )
            num_rows = int(np.clip(max_rows, 1, CHUNK_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts. Intended for rows that represent a large unit of work, such as a file."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow`, shipping this library so that executors do not need it installed.

    Unused Arrow memory is released after every batch. The allocator would otherwise retain it,
    leaving it unavailable to numpy and the executor's other processes.
    """

    def apply_and_release_memory(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def _ship_library(spark: SparkSession) -> None:
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package, buffer = files("plybank"), BytesIO()
    with ZipFile(buffer, "w") as archive:
        queue = [("plybank", package)]
        for name, entry in queue:
            if entry.is_dir():
                queue += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
    touch(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_schema: str,
    keep: Sequence[str],
    extra_cols: Sequence[Column] = (),
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the `keep` columns followed by those in `output_schema` (DDL), without a shuffle.

    `func` receives a chunk containing `text` and `extra_cols`, and must return one array per output
    column, with one value per row.
    """
    output_fields = StructType.fromDDL(output_schema).fields
    passthrough = passthrough_columns(keep, (field.name for field in output_fields))
    aliased_cols = [
        named(name).alias(f"_kept_{i}") for i, name in enumerate(passthrough)
    ]
    input_df = docs.select(*aliased_cols, sanitised_text(), *extra_cols)
    schema = StructType(input_df.schema.fields[: len(passthrough)] + output_fields)
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes):
            outputs = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk), arrow_types)
            ]
            yield pa.record_batch(
                chunk.columns[: len(passthrough)] + outputs, names=schema.names
            )

    return map_batches(input_df, process_batches, schema).toDF(
        *passthrough, *(field.name for field in output_fields)
    )
