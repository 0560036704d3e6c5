"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from almoner.catalog import get_all_queries
from almoner.cli import main
from tests.tables import export_record, gift, rows


def test_list_describes_every_query(capsys):
    main(["list"])
    query_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in query_lines] == list(get_all_queries())
    assert all(len(words) > 3 for words in query_lines)


def test_run_writes_result_to_output_path(spark, data, tmp_path):
    data.add(gift=[gift("C1")])
    output_path = str(tmp_path / "trend")
    main(
        [
            "run",
            "giving_trend",
            "--data",
            data.path,
            "--output",
            output_path,
            "--format",
            "csv",
        ]
    )
    assert rows(spark.read.csv(output_path, header=True), "total_giving") == [
        ("100.00",)
    ]


def test_sql_queries_stored_job_output(data, store, capsys):
    data.add(crm_export=[export_record(1, "gift", gift("C1", amount="12.34"))])
    main(["run", "load_gift", "--data", data.path, "--store", store.folder.path])
    main(["sql", "SELECT 2 * sum(gift_amount) FROM gift", "--store", store.folder.path])
    assert "24.68" in capsys.readouterr().out


def test_publish_requires_persistent_metastore(spark, store, capsys):
    store.replace("numbers", spark.range(1))
    with pytest.raises(SystemExit):
        main(["publish", "analytics", "--store", store.folder.path])
    assert "views would end with this session" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nonsense"], "no query 'nonsense'"),
        (["giving_trend", "--every", "1 hour"], "no --every"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])
    assert message in capsys.readouterr().err
