"""Tests for the CLI and for invariants shared by all the jobs it lists."""

import pytest

from dishlake.cli import main
from dishlake.sources.store import Store
from dishlake.sources.table_set import TableSet
from tests.support import add_parquet_file, make_load_record, values, write_export


@pytest.fixture(scope="module")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


def test_store_lifecycle(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args], spark) == 0

    store_path = tmp_path / "store"
    output_path = tmp_path / "out"
    run_cli("generate", store_path, "--size", 2, "--now", "2030-06-01")
    add_parquet_file(
        tmp_path, "load_records", [make_load_record(1, 1, "users", {"surname": "Zed"})]
    )
    run_cli("load", tmp_path / "load_records.parquet", store_path)
    run_cli(
        "run",
        "users_by_surname_prefix",
        store_path,
        "prefix=Z",
        "--save",
        tmp_path / "found",
    )
    assert values(spark.read.parquet(str(tmp_path / "found")), "id") == [101]

    run_cli("reports", store_path, output_path, "--as-of", "2030-06-01", "--sets", 1)
    assert 20 < TableSet(spark, output_path).read("recent_orders").count() < 100
    assert "order_dayparts" not in TableSet(spark, output_path)

    run_cli("delete", store_path, store_path, "--table", "users", "--where", "id > 1")
    assert set(
        values(Store(spark, store_path).table("delivery_orders"), "user_id")
    ) == {1}
    run_cli("reset", store_path)
    assert Store(spark, store_path).next_ids(["users"]) == {"users": 102}

    run_cli("unused", store_path)
    assert f"{store_path}/users/" in capsys.readouterr().out
    run_cli("jobs")
    assert "top_users_by_spend" in capsys.readouterr().out


def test_invalid_arguments_exit_with_error_message(spark, small_export, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        main(["reset", str(tmp_path)], spark)
    with pytest.raises(SystemExit, match="takes k"):
        main(["run", "top_users_by_spend", small_export, "limit=3"], spark)
