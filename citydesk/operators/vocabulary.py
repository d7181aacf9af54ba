"""The category-to-index mapping shared by tables and models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.columns import literal_array
from citydesk.operators.joins import VALUE_ID, compute_per_distinct_value, lookup_join
from citydesk.operators.ranking import add_row_numbers
from citydesk.operators.sizing import collect_inline_values
from citydesk.schemas import VOCABULARY
from citydesk.sources.files import read_parquet, write_parquet


@dataclass(frozen=True)
class Vocabulary:
    """Distinct categories with contiguous zero-based indices.

    ``table`` has the columns ``category`` and ``category_idx``. A small vocabulary also holds its
    names in ``labels``, so arrays are encoded and decoded without a shuffle. A larger vocabulary
    stays distributed and is applied with a join.
    """

    table: DataFrame
    labels: tuple[str, ...] | None = None

    @classmethod
    def of(cls, spark: SparkSession, labels: Sequence[str]) -> Self:
        """Create a vocabulary that indexes ``labels`` in the given order."""
        entries = F.posexplode(literal_array(labels, "string")).alias(
            "category_idx", "category"
        )
        table = spark.range(1, numPartitions=1).select(entries).select(VOCABULARY.names)
        return cls(table, tuple(labels))

    @classmethod
    def fit(cls, df: DataFrame, column: str = "categories") -> Self:
        """Index the distinct elements of an array column in code point order."""
        categories = df.select(F.explode(column).alias("category")).dropna().distinct()
        labels = collect_inline_values(categories)
        if labels is not None:
            return cls.of(df.sparkSession, labels)
        indexed = add_row_numbers(categories, [], ["category"], "category_idx")
        return cls(
            indexed.withColumn("category_idx", (F.col("category_idx") - 1).cast("int"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        table = read_parquet(spark, path, VOCABULARY)
        entries = collect_inline_values(
            table.select(F.struct("category_idx", "category").alias("entry"))
        )
        return cls(
            table,
            None if entries is None else tuple(entry.category for entry in entries),
        )

    def save(self, path: str) -> int:
        """Write the vocabulary as Parquet and return its size."""
        return write_parquet(self.table, path)

    def size(self) -> int:
        return self.table.count() if self.labels is None else len(self.labels)

    def encode(
        self, df: DataFrame, input_col: str = "categories", into: str = "categories_idx"
    ) -> DataFrame:
        """Encode category names as a parallel array of indices. Unknown names fail the job."""
        if self.labels is None:
            encoded = self._translate_by_join(
                df, input_col, into, "category", "category_idx"
            )
            return encoded.withColumn(
                into, F.zip_with(into, input_col, _require_category_index)
            )
        indices = F.map_from_arrays(
            literal_array(self.labels, "string"),
            literal_array(range(len(self.labels)), "int"),
        )
        return df.withColumn(
            into,
            F.transform(
                input_col, lambda name: _require_category_index(indices[name], name)
            ),
        )

    def decode(
        self, df: DataFrame, input_col: str = "categories_idx", into: str = "categories"
    ) -> DataFrame:
        """Decode an array of indices to names, preserving order and skipping unknown indices."""
        if self.labels is None:
            decoded = self._translate_by_join(
                df, input_col, into, "category_idx", "category"
            )
            return decoded.withColumn(into, F.array_compact(into))
        labels = literal_array(self.labels, "string")
        names = F.transform(input_col, lambda number: F.get(labels, number.cast("int")))
        return df.withColumn(into, F.array_compact(names))

    def _translate_by_join(
        self, df: DataFrame, input_col: str, into: str, join_key: str, value_col: str
    ) -> DataFrame:
        """Map ``input_col`` element-wise to ``into``, with null for out-of-vocabulary elements."""

        def translate(arrays_df: DataFrame) -> DataFrame:
            elements = arrays_df.filter(F.col("value").isNotNull()).select(
                VALUE_ID, F.posexplode_outer("value").alias("place", join_key)
            )
            indexed_value = F.when(
                F.col("place").isNotNull(), F.struct("place", value_col)
            )
            ordered = F.sort_array(F.collect_list(indexed_value))[value_col].alias(
                "_translated"
            )
            return (
                lookup_join(elements, self.table, [join_key])
                .groupBy(VALUE_ID)
                .agg(ordered)
            )

        translated = compute_per_distinct_value(df, input_col, translate)
        return translated.withColumn(into, F.col("_translated")).drop("_translated")


def _require_category_index(number: Column, name: Column) -> Column:
    error_message = F.concat_ws(" ", F.lit("The vocabulary lacks the category"), name)
    return F.coalesce(number, F.raise_error(error_message).cast("int"))
