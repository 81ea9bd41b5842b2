from datetime import date

import pytest

from tallyworks import Period, cli
from tallyworks.definitions import sql_definition
from tests.support import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_job_runs_for_given_period_and_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "oz_ad_spend",
            awkward_dir,
            str(tmp_path),
            "--period",
            "2025-05-12",
            "2025-05-12",
        ]
    )
    expected = run_sql(
        sql_definition("oz_ad_spend", Period(date(2025, 5, 12), date(2025, 5, 12))),
        awkward_dir,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "results" / "oz_ad_spend")), expected
    )


def test_incremental_job_updates_table_without_copying_it(spark, awkward_dir, tmp_path):
    cli.main(
        ["finance_daily_merge", awkward_dir, str(tmp_path), "--since", "2025-05-18"]
    )
    partitions = {
        path.name for path in (tmp_path / "wb_finance_daily").glob("date_sales=*")
    }
    assert partitions == {"date_sales=2025-05-18", "date_sales=2025-05-19"}
    assert not (tmp_path / "results").exists()


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--as-of", "2025-05-12"], "oz_ad_spend does not take --as-of"),
        (["--period", "2025-05-12", "2025-05-11"], "before it starts"),
    ],
)
def test_rejects_invalid_options(awkward_dir, tmp_path, capsys, options, complaint):
    with pytest.raises(SystemExit):
        cli.main(["oz_ad_spend", awkward_dir, str(tmp_path), *options])
    assert complaint in capsys.readouterr().err
