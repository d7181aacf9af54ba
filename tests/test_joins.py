"""Tests for broadcast lookups, skew joins, row numbering, substring joins and label encoding."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citydesk import settings
from citydesk.operators.joins import LookupTable, skew_join
from citydesk.operators.ranking import get_first_per_key, add_row_numbers
from citydesk.operators.substrings import join_contained_terms
from citydesk.operators.vocabulary import Vocabulary
from tests.support import assert_same_rows, frame, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows where a third share one hot key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(row_id % 6 != 1, row_id % 500)
    return spark.range(6_000, numPartitions=40).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, nothing_is_small, skewed, how):
    lookup_df = spark.range(-1, 300).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("fact")
    )
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_and_null_keys_across_partitions(
    spark, nothing_is_small, configure, skewed
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = skew_join(skewed, spark.range(-1, 300).toDF("key"), ["key"])
    key_partition_counts = Counter(
        collect_rows(joined_df, "key", F.spark_partition_id())
    )
    assert max(key_partition_counts.values()) <= 500


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure):
    lookup_df = spark.range(1_000).withColumn("fact", F.repeat(F.lit("x"), 100))
    configure({settings.MAX_BROADCAST_BYTES.key: "200000"})
    assert LookupTable(lookup_df, ["id"], measure=True).is_small
    configure({settings.MAX_BROADCAST_BYTES.key: "50000"})
    assert not LookupTable(lookup_df, ["id"], measure=True).is_small


def test_get_first_per_key_returns_whole_rows_including_nulls(spark):
    rows = [(2, "a", "x"), (1, "a", None), (3, None, "y")]
    df = frame(spark, "n int, key string, v string", rows)
    assert_same_rows(
        get_first_per_key(df, ["key"], ["n"]), [(1, "a", None), (3, None, "y")]
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_add_row_numbers_matches_window_across_range_partitions(
    spark, configure, groups
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_id = F.col("id")
    team = F.when(row_id % 3 == 0, "big").when(
        row_id % 5 > 0, (row_id % 7).cast("string")
    )
    df = spark.range(3_000).withColumns(
        {"team": team, "score": F.nullif(row_id % 11, F.lit(0))}
    )
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected_df = df.withColumn("n", F.row_number().over(window))
    assert_same_rows(add_row_numbers(df, groups, order_by, "n"), expected_df)


def test_join_contained_terms_matches_nested_loop(spark, either_plan):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aก.🙏\n", k=rng.randrange(12))) for _ in range(200)]
    terms = ["", "a", "aก", "aกa", ".", "a.🙏", "\n\n", "absent"]
    matches_df = join_contained_terms(
        frame(spark, "text string", [(text,) for text in [*texts, None]]),
        "text",
        frame(spark, "term string", [(term,) for term in terms]),
    )
    assert_same_rows(
        matches_df, [(text, term) for text in texts for term in terms if term in text]
    )


def test_vocabulary_indexes_in_code_point_order_and_round_trips(
    spark, either_plan, tmp_path
):
    label_lists = [
        ["z", "z", "b"],
        ["🙏", "B"],
        ["ข", "ก", "a", "\N{FULLWIDTH TILDE}"],
        [],
        None,
        ["z"],
    ]
    df = frame(spark, "categories array<string>", [(labels,) for labels in label_lists])
    Vocabulary.fit(df).save(str(tmp_path / "vocabulary"))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "vocabulary"))
    sorted_labels = ["B", "a", "b", "z", "ก", "ข", "\N{FULLWIDTH TILDE}", "🙏"]
    assert_same_rows(vocabulary.table, list(zip(sorted_labels, range(8))))
    assert_same_rows(
        vocabulary.decode(vocabulary.encode(df), into="decoded"),
        [
            (
                labels,
                labels and [sorted_labels.index(label) for label in labels],
                labels,
            )
            for labels in label_lists
        ],
    )


def test_vocabulary_skips_unknown_indices_and_rejects_unknown_labels(
    spark, either_plan
):
    vocabulary = Vocabulary.fit(
        frame(spark, "categories array<string>", [(["a", "b"],)])
    )
    indices_df = frame(spark, "categories_idx array<float>", [([1, 2, -1, 0],)])
    assert collect_rows(vocabulary.decode(indices_df), "categories") == [(["b", "a"],)]
    with pytest.raises(Exception, match="lacks the category c"):
        vocabulary.encode(
            frame(spark, "categories array<string>", [(["a", "c"],)])
        ).collect()
