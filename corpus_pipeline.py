"""Prepare a corpus: language filtering, deduplication, secret redaction, mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage's output is materialized as Parquet in the shared directory and read by the next stage.
Every stage processes texts of any length without truncation, returns empty output for empty input,
and passes extra columns through regardless of their names. See each stage's docstring for how it
handles nulls and duplicates.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.jaccard_join import drop_near_duplicates
from citydesk.llm.language_id import LanguageModel
from citydesk.llm.mixing import mix_sources, apply_mix, cyclic_weights
from citydesk.llm.piece_model import PieceModel
from citydesk.llm.queries import SOURCE_WEIGHTS
from citydesk.llm.secret_scan import redact_secrets
from citydesk.llm.sentence_pieces import encode_pieces
from citydesk.llm.tables import read_corpus_table
from citydesk.session import build_session, release_freed_memory
from citydesk.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(stage: Stage) -> Stage:
    """Wrap a stage to release memory freed by earlier jobs, since all stages share one JVM."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        result = stage(spark, docs, sf_dir)
        release_freed_memory(spark)
        return result

    return wrapper


@_with_memory_release
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it rejects.

    Texts that are null, empty or contain no letters are always dropped. If there are no labels, all
    other rows are kept. Filtering depends only on the text, so duplicate rows get the same outcome
    and nulls in other columns have no effect.
    """
    return LanguageModel.fit(docs).accepted(docs)


@_with_memory_release
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest doc_id in each connected component.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Exact duplicate rows are deduplicated too. Rows with no words or a null doc_id are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


@_with_memory_release
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder containing its verdict, and update n_chars.

    All rows are kept, including duplicates. Rows with no findings, including those with null text,
    are unchanged. All null sources are treated as a single owner.
    """
    return redact_secrets(docs, length_column="n_chars")


@_with_memory_release
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three copies each, to match cyclic source weights 5, 2, 1.

    The null source is ordered last. Texts that are null or have no words are dropped. Duplicate
    rows and rows with a null doc_id are treated as ordinary documents.
    """
    return apply_mix(docs, mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)))


@_with_memory_release
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token_ids, round_trip and n_tokens in every row, including duplicates.

    Null or empty text yields no tokens. Existing columns with any of these names are overwritten.
    """
    encoded = encode_pieces(docs, PieceModel.load(spark))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, preserving extra columns."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
