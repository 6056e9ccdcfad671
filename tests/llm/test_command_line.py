import pyarrow.parquet as pq

from plybank import cli
from plybank.llm.__main__ import TOPICS
from tests.llm.support import documents, prose


def test_cli_runs_corpus_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    documents(spark, [prose(1), "too short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = tmp_path / "verdicts"
    cli.main(
        [
            "quality_verdicts",
            "--data-dir",
            str(tmp_path),
            "--save-to",
            str(output_path),
        ],
        TOPICS,
    )
    assert pq.read_table(output_path).sort_by("doc_id")["kept"].to_pylist() == [
        True,
        False,
    ]
