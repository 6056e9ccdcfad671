"""Small test corpora and helpers. All texts are synthetic, and the edge cases are intentional."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from plybank.llm.corpus import TABLE_SCHEMAS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é no-break space \x1c\x85",
    "  two  spaces\n\nand\tmore   ",
    "\x00 nul ▁ mark ▁▁ é ﬁ Ｗｉｄｅ ΟΔΟΣ",
    "梦里花落知多少 \U0001f600\U0001f9ea",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b it's 1,234.5",
    "x" * 5_000,
]


def prose(seed, n_words=60):
    """Generate lines of seeded random words, about a third of which are English stop words."""
    rng = random.Random(seed)

    def generate_word(position):
        random_word = "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(5, 8)))
        word = rng.choice(["the", "of", "and"]) if position % 3 == 1 else random_word
        return word + (".\n" if position % 17 == 16 else " ")

    return "".join(map(generate_word, range(n_words))).strip()


LONG_TEXT = prose("long", 60_000)


def split_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def make_edge_case_rows():
    """Return (id, text) pairs covering edge-case texts, a long text, a duplicate and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, prose("twice")], 1000))
    return [*rows, rows[-1], (None, prose("nameless"))]


def documents(spark, rows):
    """Build a documents DataFrame from texts (assigned ids from 0) or tuples starting with an id."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, TABLE_SCHEMAS["documents"], rows).coalesce(2)


def with_clashing_columns(docs, *names):
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "odd.name"))
    )


def read_sample_rows(sample_data, table="documents", size="sf0.01"):
    return pq.read_table(sample_data / size / f"{table}.parquet").to_pylist()


def write_corpus(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
    return sort_rows(connection.execute(statement).fetchall())


def sort_rows(rows):
    """Sort tuples with nulls last, matching the order of `tests.support.values`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
