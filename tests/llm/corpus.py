"""Synthetic documents for the corpus tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key word size set cell label count summary offset _salt _splits _place text_key secrets "
    "score logits shard slot times weight target found rejected high low salt payload licenses"
).split()

SYLLABLES = {
    "en": "th the ing er and wh ed on at ly".split(),
    "de": "sch ung keit ein ver ü pf ie ch tz".split(),
    "fr": "eau oi ment é que è ier aux ç elle".split(),
}


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, and duplicates."""
    text = generate_text("odd", 60)
    return [
        (9001, None, "en", "web"),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c ", None, None),
        (9004, generate_text("long", 60_000), "en", "books"),
        (9005, "on" * 40_000, None, "web"),
        (9006, text, None, None),
        (9007, text, "en", "web"),
        (9007, text, "en", "web"),
        (None, generate_text("no id", 40), "en", "web"),
        (9008, "İ ẞ \U0001f600 ไทย\x00 漢字 \x1c end", None, "web"),
    ]


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b")]
    )


def load_sample_documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet").collect()
