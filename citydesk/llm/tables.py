"""Corpus tables, each stored as a Parquet file or directory named ``<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (1 is good, 0 is bad), toxic
- ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from citydesk.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
