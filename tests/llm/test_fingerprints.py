from itertools import combinations

import pytest
from pyspark.sql import functions as F

from citydesk.llm.fingerprints import digest_similarity, quartile_digest
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "left string, right string")
    digests = [quartile_digest(F.col(column)) for column in pairs_df.columns]
    return [row[0] for row in pairs_df.select(digest_similarity(*digests)).collect()]


def test_digest_encodes_bucket_quartiles(spark):
    text = generate_text(0, 150, "fr")
    data, counts = bytes(4) + text.encode(), [0] * 256
    for end in range(4, len(data)):
        for pair_index, (first, second) in enumerate(
            combinations(data[end - 4 : end], 2)
        ):
            triplet = int.from_bytes([pair_index, data[end], first, second])
            counts[triplet * 0x9E3779B1 % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    digest = spark.range(1).select(quartile_digest(F.lit(text))).first()[0]
    assert int(digest[6:], 16) == int(codes, 4)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(0, 400)
    replacement = generate_text(1, 400, "de")
    edits = [
        text[:offset] + replacement[offset : len(text)]
        for offset in (len(text), len(text) - 50, 1_500, 700, 0)
    ]
    scores = compute_similarities(spark, [(text, edited) for edited in edits])
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.85 and 0 <= scores[-1] < 0.35
    assert compute_similarities(
        spark, [(edited, text) for edited in edits]
    ) == pytest.approx(scores)


def test_similarity_handles_short_long_and_null_texts(spark):
    long_text = generate_text(0, 40_000)
    pairs = [
        (None, ""),
        ("one word", "ten cats"),
        (long_text, long_text + generate_text(1, 9_000, "fr")),
    ]
    empty_score, short_score, appended_score = compute_similarities(spark, pairs)
    assert empty_score == 1 and short_score < 0.4 and 0.5 < appended_score < 1
    null_similarity = digest_similarity(
        quartile_digest(F.lit("a")), F.lit(None).cast("string")
    )
    assert spark.range(1).select(null_similarity).first()[0] is None


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_fingerprints_match_iff_texts_are_equal(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    pairs = {
        (row[0] or "", row[1])
        for row in docs.select("text", quartile_digest(F.col("text"))).collect()
    }
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert all(len(digest) == 134 for _, digest in pairs)
