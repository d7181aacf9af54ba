"""Tests for physical plan properties that matter at scale and for intermediate result storage."""

import re

import pytest

from citydesk import workspace
from citydesk.operators import cleaning
from citydesk.plans import (
    context,
    dashboard,
    export,
    geography,
    pages,
    patterns,
    prediction,
)
from citydesk.sources import database
from citydesk.sources.tables import read_table
from tests.support import get_physical_plan

SHUFFLE = " Exchange "


@pytest.mark.parametrize(
    "query",
    [
        context.enrich_complaints,
        context.district_traffic_lights,
        export.parse_export_fields,
        geography.check_recorded_areas,
        patterns.sample_fraction,
        patterns.sample_rows,
        prediction.review_predictions,
    ],
)
def test_plan_has_no_shuffle(spark, tables_dir, query):
    assert SHUFFLE not in get_physical_plan(query(spark, tables_dir))


def test_cleaning_and_geotagging_use_no_python_udfs(spark, tables_dir):
    export_df = read_table(spark, tables_dir, "complaint_export")
    cleaned_df = cleaning.build_export_vocabulary(export_df).encode(
        cleaning.get_categorized_complaints(export_df)
    )
    assert SHUFFLE not in get_physical_plan(cleaned_df)
    assert "Python" not in get_physical_plan(cleaned_df)
    assert "Python" not in get_physical_plan(
        geography.location_match_rate(spark, tables_dir)
    )


def test_area_filter_is_pushed_down_and_columns_are_pruned(
    spark, tables_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        dashboard.count_matching(spark, tables_dir, district="North")
    )
    assert SHUFFLE in plan
    assert "EqualTo(district,North)" in plan
    assert "ReadSchema: struct<district:string,categories:array<string>>" in plan


@pytest.mark.parametrize(
    "query",
    [pages.extract_infobox, context.clean_green_space, prediction.classifier_quality],
)
def test_downstream_filters_do_not_duplicate_udf_evaluation(spark, tables_dir, query):
    assert (
        len(
            re.findall(
                "ArrowEvalPython|MapInArrow",
                get_physical_plan(query(spark, tables_dir)),
            )
        )
        == 1
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file_path,) = workspace.materialize(
        spark.range(1, numPartitions=1), "test"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_embedded_database_is_rejected_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match=database.URL_SETTING):
        database.Database.from_settings(spark)
