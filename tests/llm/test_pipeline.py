from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from plybank.llm.corpus import tokenizer_file
from plybank.llm.queries import PIECE_MODEL
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import values

BENCHMARK_ITEMS = [{"item_id": 1, "text": prose("question", 30)}]


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_text, other_text = prose(1, 200), prose(2)
    # The password is a dummy test value.
    texts = [
        clean_text.upper(),
        clean_text,
        f"{clean_text} with a few more words",
        f"{prose(3)} {BENCHMARK_ITEMS[0]['text']}",
        f"{other_text} password=7f3a9c1e5b8d2f604a",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(
        spark, write_corpus(tmp_path, benchmark=BENCHMARK_ITEMS)
    )

    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    assert values(encoded, "doc_id", "ids") == [
        (1, reference.encode(clean_text)),
        (4, reference.encode(f"{other_text} password=[SECRET]")),
    ]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=BENCHMARK_ITEMS)
    rows = make_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows), "kept", "row", "ids")
    results = {
        name: stage(spark, docs, data_dir) for name, stage in corpus_pipeline.STAGES
    }
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])
    assert {name: len(result.collect()) for name, result in results.items()} == {
        "quality_rules": 4,
        "near_duplicates": len(rows) - 2,
        "decontamination": len(rows),
        "secret_scan": len(rows),
        "piece_encoding": len(rows),
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, benchmark=BENCHMARK_ITEMS)
        ).collect()
        == []
    )
