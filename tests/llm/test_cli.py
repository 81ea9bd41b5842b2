import pytest

from tallyworks.llm import cli
from tallyworks.llm.token_files import read_token_files
from tests.llm.samples import corpus
from tests.support import collect_sorted


def test_job_writes_result_table_alongside_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    corpus(spark, ["two words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    cli.main(["packed_tokens", str(tmp_path), f"{tmp_path}/out"])
    result_df = spark.read.parquet(f"{tmp_path}/out/results/packed_tokens")
    for df in (result_df, read_token_files(spark, f"{tmp_path}/out/tokens")):
        assert collect_sorted(df, "doc_id", "start", "n_tokens") == [
            (0, 0, 3),
            (1, 3, 1),
        ]


def test_rejects_option_not_supported_by_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["language_id", "in", "out", "--tokenizer-dir", "vocabularies"])
    assert "does not take --tokenizer-dir" in capsys.readouterr().err
