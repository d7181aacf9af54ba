"""Tests for load, merge and batch costs as the table grows, and dashboard results after writes."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from citydesk import settings
from citydesk.jobs.complaint_store import (
    append_new_tickets,
    complaint_table,
    merge_tickets,
)
from citydesk.plans import dashboard
from citydesk.schemas import COMPLAINT_STORE
from citydesk.sources import filesystem, keyed_table
from tests.support import (
    assert_same_rows,
    at,
    complaint,
    frame,
    get_physical_plan,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def table(spark, tmp_path):
    return complaint_table(spark, f"{tmp_path}/complaint_store.parquet")


def make_batch(spark, *rows):
    return frame(spark, COMPLAINT_STORE, rows)


def test_dashboard_is_correct_after_append_merge_and_compaction(
    spark, tmp_path, table, either_plan
):
    def query_dashboard():
        count_row = dashboard.count_matching(
            spark, str(tmp_path), "North", ["road"]
        ).first()
        top_categories_df = dashboard.top_categories(
            spark, "elsewhere", "North", store=table.path
        )
        return count_row.complaints, sorted(
            collect_rows(top_categories_df, "rank", "category", "mentions")
        )

    initial_rows = [complaint("a"), complaint("b"), complaint("c", district="South")]
    append_new_tickets(table, make_batch(spark, *initial_rows), f"{tmp_path}/rejected")
    assert query_dashboard() == (2, [(1, "road", 2)])
    for hour, category in enumerate(["light", "drain"], 1):
        updated_row = complaint("a", timestamp=at(hour), categories=[category])
        merge_tickets(
            table,
            make_batch(spark, updated_row, complaint("d")),
            f"{tmp_path}/rejected",
        )
        assert query_dashboard() == (2, [(1, "road", 2), (2, category, 1)])
    table.compact()
    assert table.append_new(make_batch(spark, *initial_rows)) == 0
    assert query_dashboard() == (2, [(1, "road", 2), (2, "drain", 1)])


def test_merge_does_not_read_or_rewrite_stored_text(spark, tmp_path, table):
    table.append(make_batch(spark, *[complaint(f"{n}") for n in range(50)]))
    stored_df = table.read()
    unreadable_df = stored_df.withColumn(
        "complaint", F.raise_error("was read").cast("string")
    )
    changes_df = make_batch(
        spark, complaint("7", timestamp=at(1)), complaint("8"), complaint("new")
    )
    with mock.patch.object(keyed_table.KeyedTable, "read", lambda _: unreadable_df):
        assert (
            merge_tickets(table, changes_df, f"{tmp_path}/rejected").rows_written == 2
        )
    assert set(stored_df.inputFiles()) < set(table.read().inputFiles())
    assert table.read().count() == 51
    assert " Exchange " not in get_physical_plan(table.read())


def test_duplicate_keys_conflict_on_microsecond_difference_but_not_signed_zero(
    spark, tmp_path, table
):
    rows = [complaint("a"), complaint("a", timestamp=at().replace(microsecond=1))]
    rows += [complaint("b", latitude=0.0), complaint("b", latitude=-0.0)]
    report = append_new_tickets(table, make_batch(spark, *rows), f"{tmp_path}/rejected")
    assert (collect_sorted_values(table.read(), "ticket_id"), report.rows_rejected) == (
        ["b"],
        2,
    )


def test_load_clusters_files_by_district(spark, tmp_path, table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [complaint(f"{n}", district=f"district {n % 40}") for n in range(2_000)]
    append_new_tickets(table, make_batch(spark, *rows), f"{tmp_path}/rejected")
    district_files = collect_rows(
        table.read().select("district", F.input_file_name()).distinct()
    )
    assert len(table.read().inputFiles()) == 8
    assert max(Counter(district for district, _ in district_files).values()) <= 2


def test_batch_deduplication_does_not_list_or_shuffle_previous_loads(
    spark, table, monkeypatch, configure
):
    monkeypatch.setattr(keyed_table, "LOADS_PER_INDEX", 3)
    for load_id in range(13):
        assert (
            table.append_new(
                make_batch(spark, complaint(f"{load_id:02}"), complaint("zz"))
            )
            <= 2
        )
    assert table.next_load() == 13

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with mock.patch.object(
        filesystem, "matching", wraps=filesystem.matching
    ) as listing_spy:
        new_df = table.without_stored(
            make_batch(spark, *map(complaint, ["00", "085", "10", "12"]))
        )
    assert not any("load=" in call.args[1] for call in listing_spy.call_args_list)
    assert len({Path(file_path).parent for file_path in new_df.inputFiles()}) == 3
    assert " Exchange " not in get_physical_plan(new_df)
    assert re.search(
        r"GreaterThanOrEqual\(ticket_id,00\).*LessThanOrEqual\(ticket_id,12\)",
        get_physical_plan(new_df),
    )
    assert collect_sorted_values(new_df, "ticket_id") == ["085"]

    configure({settings.MAX_BROADCAST_BYTES.key: "0"})
    assert_same_rows(table.without_stored(table.read().union(new_df)), new_df)


def test_empty_batch_creates_table_without_adding_load(spark, table):
    assert table.append_new(make_batch(spark)) == 0
    assert table.exists() and table.read().isEmpty() and table.next_load() == 0
    assert not list(Path(table.path).rglob("*.parquet"))
