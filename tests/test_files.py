"""Round-trip tests for file and database I/O. All input data is synthetic."""

import random
import uuid

import pytest

from citydesk.operators import open_data
from citydesk.schemas import COMPLAINT_STORE
from citydesk.sources import files
from citydesk.sources.database import Database, DatabaseTable
from citydesk.sources.downloads import (
    infer_csv_layout,
    parse_csv_records,
    read_files_as_downloads,
)
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    complaint,
    frame,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def awkward(spark):
    """Return synthetic complaints with special characters and edge-case values."""
    rng = random.Random(7)

    def random_text():
        return "".join(rng.choices('a,""\\ \t\r\n#\'ก🙏', k=rng.randrange(7)))

    rows = [
        complaint(
            f"#{n}",
            complaint=random_text(),
            image=random_text(),
            categories=[random_text(), random_text()],
        )
        for n in range(1_500)
    ]
    rows += [
        complaint(
            "🙏" * 20, complaint="ก\n" * 40_000, image_after=None, district=" padded "
        ),
        complaint(
            "null", complaint="null", timestamp=at(1658.5).replace(microsecond=1)
        ),
        complaint("null ", timestamp=at().replace(year=1800)),
        complaint(
            "it's", categories=[], categories_idx=[], latitude=1e-7, longitude=-1 / 3
        ),
    ]
    return frame(spark, COMPLAINT_STORE, rows)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, awkward):
    infinity = float("inf")
    non_finite_rows = [
        complaint(latitude=NAN, longitude=infinity),
        complaint(latitude=-infinity),
    ]
    df = awkward.union(frame(spark, COMPLAINT_STORE, non_finite_rows))
    assert files.write_csv(df, f"{tmp_path}/csv") == df.count()
    assert_same_rows(files.read_csv(spark, f"{tmp_path}/csv", COMPLAINT_STORE), df)


def test_json_round_trip_preserves_special_characters_without_escaping_thai(
    spark, tmp_path, awkward
):
    edge_case_rows = [complaint(image_after="", latitude=NAN, longitude=float("inf"))]
    df = awkward.union(frame(spark, COMPLAINT_STORE, edge_case_rows))
    for _ in range(2):
        files.write_json(df, f"{tmp_path}/json")
    assert_same_rows(files.read_json(spark, f"{tmp_path}/json", COMPLAINT_STORE), df)
    assert any("ก" in path.read_text("utf-8") for path in tmp_path.glob("json/*.json"))


def test_multiline_csv_drops_records_with_wrong_field_count(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('id,text\n1,"two\nlines"\n2,"say ""hi"", c:\\"\n3\n4,too,many\n')
    records_df = files.read_csv_multiline(spark, str(path))
    assert collect_rows(records_df) == [("1", "two\nlines"), ("2", 'say "hi", c:\\')]
    assert collect_sorted_values(records_df, "id") == ["1", "2"]


def test_multiline_csv_accepts_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(b"id,text\r\n1,a\r\n")
    assert collect_rows(files.read_csv_multiline(spark, str(path)), "text") == [("a",)]


def test_inferred_csv_types(spark, tmp_path):
    path = tmp_path / "figures.csv"
    path.write_text('n,share,day,size\n1,0.5,2024-01-01,"1,000"\n')
    types = [
        data_type for _, data_type in files.read_csv_inferred(spark, str(path)).dtypes
    ]
    assert types == ["int", "double", "date", "string"]


def test_downloaded_records_are_matched_by_header_name(spark, tmp_path):
    bodies = [
        "a,b.c\n1,2\nshort\n3,\n",
        'No,b.c,a\n1,"x\ny",4\n1,2,3,4\n',
        "a\n5\n",
        "a,d\n",
        "",
    ]
    for index, body in enumerate(bodies):
        (tmp_path / f"{index}.csv").write_text(body)
    downloads_df = read_files_as_downloads(spark, str(tmp_path), "traffic")
    assert infer_csv_layout(downloads_df)[0] == ["a", "b.c", "No", "d"]
    assert_same_rows(
        parse_csv_records(downloads_df, ["a", "b.c"], keep=["file_id", "record_no"]),
        [(1, 1, "1", "2"), (1, 2, "3", None), (2, 1, "4", "x\ny"), (3, 1, "5", None)],
    )


def test_large_file_records_are_numbered_sequentially(spark):
    body = "n\n" + "\n".join(map(str, range(1, 5_001)))
    records_df = parse_csv_records(
        frame(spark, "body string", [(body,)]), ["n"], keep=["record_no"]
    )
    assert collect_rows(records_df) == [
        (record_no, str(record_no)) for record_no in range(1, 5_001)
    ]


def test_read_csv_by_name_matches_parsed_downloads(spark, tmp_path):
    bodies = {
        "usual": 'id,text\n1,"two\nlines"\nshort\n',
        "same [layout] 100%": "id,text\n2,b\n",
        "reordered": "\n\ntext,extra,id\nc,x,3\n",
        "missing": "\N{BYTE ORDER MARK}id\r\n4\r\n",
        "repeated": "id,text,text\n5,first,second\n",
        "other case": 'ID,id,"Te\nxt"\nx,6,y\n',
        "empty": "",
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.csv").write_bytes(body.encode())
    records_df = files.read_csv_by_name(spark, str(tmp_path), ["id", "text"])
    expected_texts = ["two\nlines", "b", "c", None, "first", None]
    assert_same_rows(
        records_df,
        [(str(row_id), text) for row_id, text in enumerate(expected_texts, 1)],
    )
    downloads_df = read_files_as_downloads(spark, str(tmp_path), "export")
    assert_same_rows(records_df, parse_csv_records(downloads_df, records_df.columns))


def test_stations_csv_handles_dotted_headers_dashes_and_footnotes(spark, tmp_path):
    lines = [
        "id,district_name,feb_average_PM2.5",
        "1,North, - ",
        "2,North,30.5",
        ",,",
        "* note,,",
    ]
    (tmp_path / "dust.csv").write_text("\n".join(lines))
    stations_df = open_data.parse_stations_csv(
        read_files_as_downloads(spark, str(tmp_path), "dust")
    )
    february_df = open_data.unpivot_station_months(stations_df).filter("month_no = 2")
    assert_same_rows(february_df.select("row_no", "average"), [(1, None), (2, 30.5)])


@pytest.fixture
def database(spark):
    return Database.from_settings(spark)


@pytest.fixture
def table():
    return DatabaseTable(f"Test {uuid.uuid4().hex}", "complaints", COMPLAINT_STORE)


def tickets(spark, *ticket_ids):
    return frame(
        spark, COMPLAINT_STORE, [complaint(ticket_id) for ticket_id in ticket_ids]
    )


def test_database_preserves_special_characters_and_reads_balanced_partitions(
    database, table, awkward
):
    assert database.write_table(awkward, table) == awkward.count()
    result_df = database.read_table(table)
    assert_same_rows(result_df, awkward)
    partition_ids = collect_sorted_values(
        result_df.selectExpr("spark_partition_id() AS part"), "part"
    )
    assert (
        max(map(partition_ids.count, set(partition_ids)))
        < 1.1 * len(partition_ids) / database.connections
    )


def test_append_and_replace_enforce_key_uniqueness(spark, database, table):
    database.write_table(tickets(spark, "a", "b"), table)
    database.write_table(tickets(spark, "b", "c"), table, "replace")
    assert database.write_table(tickets(spark, "B"), table, "append") == 1
    for duplicate_key_df in (tickets(spark, "d", "c"), tickets(spark, "e", "e")):
        with pytest.raises(Exception, match="key"):
            database.write_table(duplicate_key_df, table, "append")
    with pytest.raises(Exception, match="key"):
        database.write_table(tickets(spark, "e", "e"), table, "replace")
    assert collect_sorted_values(database.read_table(table), "ticket_id") == [
        "B",
        "b",
        "c",
    ]


def test_tables_with_same_name_are_isolated_by_schema(spark, database, table):
    other_table = DatabaseTable(
        table.schema_name.replace(" ", "_"), table.name, table.columns
    )
    database.write_table(tickets(spark, "a"), table)
    database.write_table(tickets(spark, "b", "c"), other_table)
    count_dfs = [
        database.read_query(f"SELECT COUNT(*) n FROM {t.sql_name}")
        for t in (table, other_table)
    ]
    assert [df.first()[0] for df in count_dfs] == [1, 2]


def test_write_table_deduplicates_rows_from_task_retries(
    spark, database, table, monkeypatch
):
    original_insert = Database._insert
    attempt_counts = iter([2, 1])

    def replay_insert(*args):
        for _ in range(next(attempt_counts)):
            original_insert(*args)

    monkeypatch.setattr(Database, "_insert", replay_insert)
    assert database.write_table(tickets(spark, "a", "b"), table) == 2
    assert collect_sorted_values(database.read_table(table), "ticket_id") == ["a", "b"]
