"""End-to-end CLI tests, including loading downloads and form submissions into one complaint table."""

import json

import pytest

from citydesk.cli import main
from citydesk.jobs.complaint_store import complaint_table
from citydesk.schemas import COMPLAINT_EXPORT, COMPLAINT_STORE
from citydesk.sources.database import URL_SETTING, Database, DatabaseTable
from citydesk.sources.files import write_csv
from citydesk.sources.tables import table_path
from tests.support import make_export_row, frame, collect_rows, collect_sorted_values


def run(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*words, *flags])


def test_list_prints_query_descriptions(capsys):
    run("list")
    assert "three most frequent categories" in capsys.readouterr().out


def test_query_writes_requested_output_format(spark, tables_dir, tmp_path):
    run(
        "query",
        "count_matching",
        tables=tables_dir,
        output=tmp_path / "count",
        format="json",
    )
    (output_file,) = tmp_path.glob("count/*.json")
    assert json.loads(output_file.read_text("utf-8"))["complaints"] > 0


def test_loaded_csv_snapshots_are_queryable_with_dashboard_filters(spark, tmp_path):
    rows = [
        make_export_row("a"),
        make_export_row("b", type="{drain}"),
        make_export_row("c", district="South"),
    ]
    write_csv(
        frame(spark, COMPLAINT_EXPORT, rows), f"{tmp_path}/files/snapshot=2024-01-01"
    )
    store_path = tmp_path / "store"
    run("load-csv", snapshots=tmp_path / "files", store=store_path)
    cleaned_path = store_path / "_loads/snapshot=2024-01-01/cleaned"
    run("merge-export", cleaned=cleaned_path, work_dir=tmp_path, store=store_path)
    for expected, filters in {
        "abc": {},
        "a": {"district": "North", "categories": "road"},
    }.items():
        run(
            "query",
            "filter_complaints",
            store=store_path,
            output=tmp_path / expected,
            **filters,
        )
        assert collect_sorted_values(
            spark.read.parquet(f"{tmp_path}/{expected}"), "ticket_id"
        ) == [*expected]
    with pytest.raises(SystemExit, match="takes no subdistrict"):
        run("query", "top_categories", store=store_path, subdistrict="Hill")


def test_show_poll_prints_archived_poll_as_of_timestamp(
    spark, tables_dir, tmp_path, capsys
):
    run(
        "archive-feed",
        downloads=table_path(tables_dir, "landed_files"),
        output=tmp_path,
    )
    run("show-poll", archive=tmp_path, at="2030-01-01")
    assert isinstance(json.loads(capsys.readouterr().out), dict)
    with pytest.raises(SystemExit, match="no poll"):
        run("show-poll", archive=tmp_path, at="2000-01-01")


def test_land_csv_applies_declared_schema(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'comment,extra,ticket_id\n"two\nlines",x,T-1\n'
    )
    run("land-csv", csv=tmp_path / "export.csv", output=tmp_path / "landed")
    landed_df = spark.read.parquet(f"{tmp_path}/landed")
    assert collect_rows(landed_df) == [("T-1", None, "two\nlines", *[None] * 8)]


@pytest.mark.parametrize(
    "command, source, table, target, written",
    [
        ("archive-feed", "downloads", "landed_files", "output", "polls"),
        ("build-directory", "pages", "district_pages", "output", "parquet"),
        (
            "build-dimensions",
            "downloads",
            "landed_files",
            "output",
            "dim_subdistrict.parquet",
        ),
        ("drain-queue", "queue", "untagged_queue", "work_dir", "archive"),
    ],
)
def test_jobs_write_output_tables(
    spark, tables_dir, tmp_path, command, source, table, target, written
):
    run(command, **{source: table_path(tables_dir, table), target: tmp_path})
    assert spark.read.parquet(f"{tmp_path}/{written}").count() > 100


def test_publish_includes_batch_loaded_and_submitted_complaints(
    spark, tables_dir, tmp_path, configure
):
    store_path = tmp_path / "store"
    table = complaint_table(spark, str(store_path))
    downloads_path = table_path(tables_dir, "landed_files")
    run(
        "load-export",
        downloads=downloads_path,
        work_dir=tmp_path / "load",
        store=store_path,
    )
    loaded_count = table.read().count()
    run(
        "train-classifier",
        store=store_path,
        split_at="2024-12-01",
        output=tmp_path / "trained",
    )
    run(
        "take-submissions",
        submissions=table_path(tables_dir, "submissions"),
        boundaries=table_path(tables_dir, "boundaries"),
        classifier=tmp_path / "trained/model",
        work_dir=tmp_path / "posts",
        store=store_path,
    )
    run("compact-store", store=store_path)
    database = Database.from_settings(spark)
    configure({URL_SETTING: database.url})
    run("publish", store=store_path, schema="dashboard", table="complaints")
    with pytest.raises(SystemExit, match="no complaint table"):
        run(
            "publish",
            store=tmp_path / "mistyped",
            schema="dashboard",
            table="complaints",
        )
    published_df = database.read_table(
        DatabaseTable("dashboard", "complaints", COMPLAINT_STORE)
    )
    assert 0 < loaded_count < table.read().count() == published_df.count()
