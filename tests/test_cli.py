"""End-to-end CLI tests, from seeding an empty lakehouse to running reports."""

import pyarrow.parquet as pq
import pytest

from lakeloom.cli import main
from lakeloom.registry import get_all_queries
from lakeloom.sources.jdbc import JdbcSource
from tests.rows import grant
from tests.support import collect_sorted_rows, write_extract

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def run(tmp_path_factory):
    """Return a helper that runs a CLI command, asserts that it succeeds, and reads its output table."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert main([*map(str, args), "--output", str(output_path)]) == 0
        return pq.read_table(output_path)

    return run_command


@pytest.fixture(scope="module")
def root(run, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("lakehouse")
    run("seed", root_dir, "--customers", 20, "--orders", 100, "--tickets", 30)
    assert {("silver.customer_orders", 100), ("gold.customer_360", 20)} <= set(
        collect_sorted_rows(run("build", root_dir))
    )
    return root_dir


def test_seed_requires_replace_flag_to_overwrite_bronze(root, capsys):
    assert main(["seed", str(root)]) == 1
    assert "Pass --replace" in capsys.readouterr().err


def test_report_applies_filters_and_persona(run, root):
    filtered = run(
        "report",
        root,
        "country_slicer",
        "--where",
        "country",
        "Japan",
        "--where",
        "country",
        "Chile",
    )
    assert collect_sorted_rows(filtered) == [("Chile",), ("Japan",)]
    assert collect_sorted_rows(
        run("report", root, "country_slicer", "--persona", "Analysts")
    ) == [("United States",)]


def test_report_and_sql_apply_row_level_security_for_user_or_static_role(
    run, root, tmp_path
):
    # The user names are synthetic.
    ((owner,),) = collect_sorted_rows(
        run("sql", root, "SELECT min(account_owner) AS owner FROM customer_360")
    )
    extract = write_extract(tmp_path, {"account_owner_map": [grant(owner, "ann")]})
    owner_col = "account_owner"
    assert collect_sorted_rows(
        run("report", root, "lifetime_by_owner", "--user", "ann", extract), owner_col
    ) == [(owner,)]
    assert set(
        collect_sorted_rows(
            run("sql", root, "SELECT * FROM customer_360", "--user", "ann", extract),
            owner_col,
        )
    ) == {(owner,)}
    assert (
        collect_sorted_rows(
            run("report", root, "support_detail", "--user", "nobody", extract)
        )
        == []
    )
    assert collect_sorted_rows(
        run("report", root, "order_count", "--user", "nobody", extract)
    ) == [(100,)]
    assert collect_sorted_rows(
        run("report", root, "country_slicer", "--persona", "US Only")
    ) == [("United States",)]


def test_copy_accepts_jdbc_source(run, business, tmp_path, monkeypatch):
    # The URL and password are fake, and the database is stubbed with the business fixture.
    captured_options = []

    def fake_read(source: JdbcSource, table: str):
        captured_options.append(source.options(table))
        return business.read(table)

    monkeypatch.setattr(JdbcSource, "read", fake_read)
    (tmp_path / "connection").write_text(
        "# sales\nuser=reader\npassword=not=a-secret\n"
    )
    split_args = ("--split", "orders", "order_date", "2024-01-01", "2027-01-01", 8)
    jdbc_args = (
        "jdbc:postgresql://db.test.example/sales",
        "--connection",
        tmp_path / "connection",
        *split_args,
    )
    assert collect_sorted_rows(
        run("copy", tmp_path / "lake", *jdbc_args, "--tables", "orders"), "bronze_rows"
    ) == [(6,)]
    assert {
        "url": jdbc_args[0],
        "password": "not=a-secret",
        "numPartitions": "8",
    }.items() <= captured_options[0].items()


def test_sql_prints_result_to_stdout(root, capsys):
    assert main(["sql", str(root), "SELECT total_orders FROM executive_kpis"]) == 0
    assert "|100 " in capsys.readouterr().out


def test_sql_fails_on_denied_column(root, capsys):
    assert (
        main(
            [
                "sql",
                str(root),
                "SELECT sensitivity_tier FROM customer_360",
                "--persona",
                "Analysts",
            ]
        )
        == 1
    )
    assert "`sensitivity_tier` cannot be resolved" in capsys.readouterr().err


def test_filter_type_mismatch_reports_cast_error(root, capsys):
    assert (
        main(["report", str(root), "sales_trend", "--where", "sales_year", "soon"]) == 1
    )
    assert "lakeloom: [CAST_INVALID_INPUT] The value 'soon'" in capsys.readouterr().err


def test_user_spark_config_overrides_defaults(run, root, set_conf):
    set_conf("spark.sql.session.timeZone", "Europe/Oslo")
    assert collect_sorted_rows(
        run("sql", root, "SELECT current_timezone() AS zone")
    ) == [("Europe/Oslo",)]


def test_ask_answers_question(run, root, odd_extract):
    # This is one of the extract's synthetic users.
    answer = run("ask", root, odd_extract, "boss@test.example", "How many orders?")
    assert collect_sorted_rows(answer, "measure", "measure_value") == [
        ("order_count", 100.0)
    ]


def test_refresh_populates_empty_lakehouse(run, odd_extract, tmp_path):
    (tmp_path / "regions").mkdir()
    (tmp_path / "regions/list.csv").write_text(
        "region_id,geo,sales_region,country\nR1,a,b,c\n"
    )
    totals = run("refresh", tmp_path / "lakehouse", odd_extract, tmp_path / "regions")
    assert {("silver.regions", 1), ("gold.customer_360", 10)} <= set(
        collect_sorted_rows(totals, "table_name", "row_count")
    )


def test_report_reads_linked_streaming_table(run, odd_extract, tmp_path):
    run("stream", odd_extract, "sales_summary", tmp_path / "job")
    run("link", tmp_path / "lakehouse", "gold.sales_summary", tmp_path / "job/table")
    trend = run(
        "report", tmp_path / "lakehouse", "sales_trend", "--where", "sales_year", 2024
    )
    assert collect_sorted_rows(trend) == [(2024, 2, 41.0)]


def test_full_load_resets_incremental_copy(run, odd_extract, tmp_path):
    copy_args = ("copy", tmp_path, odd_extract, "--tables", "support_tickets")
    for _ in range(2):
        assert collect_sorted_rows(run(*copy_args), "bronze_rows", "distinct_ids") == [
            (11, 9)
        ]
        assert collect_sorted_rows(run(*copy_args, "--incremental")) == [
            ("support_tickets", 10)
        ]


def test_failure_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert main(["build", str(tmp_path)]) == 1
    assert (
        "The Silver stage failed: bronze.regions is not at" in capsys.readouterr().err
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()
