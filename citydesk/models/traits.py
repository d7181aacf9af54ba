"""Estimate a numeric target from the features available when a ticket is reported."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.export_fields import parse_category_list
from citydesk.functions.times import utc_day
from citydesk.operators.joins import lookup_join
from citydesk.sources.files import read_parquet, write_parquet
from citydesk.workspace import materialize

# Shrinks rare feature values: one seen in this many tickets gets half of its observed effect.
SHRINKAGE_TICKETS = 8

_OVERALL = "overall"


def _with_weekday(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("weekday", F.weekday(utc_day(F.col("reported_at"))))


def _categorical_features() -> dict[str, Column]:
    """Map each feature name to a non-null string column, in fitting order."""
    categories = parse_category_list(F.coalesce("type", F.lit("")))
    features = {
        "main category": F.get(categories, 0),
        "district": F.col("district"),
        "weekday": F.col("weekday").cast("string"),
        "all categories": F.array_join(categories, ","),
    }
    return {name: F.coalesce(feature, F.lit("")) for name, feature in features.items()}


def _add_effect(df: DataFrame, feature: Column, effects: DataFrame) -> DataFrame:
    lookup_df = effects.select("trait", "effect")
    joined_df = lookup_join(df.withColumn("trait", feature), lookup_df, ["trait"])
    estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    return joined_df.withColumn("estimate", estimate).drop("trait", "effect")


@dataclass(frozen=True)
class AdditiveEffectsModel:
    """A model that adds category, district and weekday effects to the overall mean.

    Each effect is the shrunken mean of the residuals from the previously fitted features.
    ``effects`` is a (kind, trait, effect) table that is joined to the tickets, so there is no limit
    on feature cardinality. Unseen feature values have zero effect.
    """

    mean: float
    effects: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, target: Column, prior: float) -> Self:
        """Fit the model on export rows whose ``reported_at`` is a timestamp.

        Tickets with identical features are pre-aggregated, so the history is scanned only once.
        ``prior`` counts as one pseudo-observation and is the estimate if there is no training data.
        """
        grouped = _with_weekday(history).groupBy("type", "district", "weekday")
        group_stats = materialize(
            grouped.agg(F.sum(target).alias("sum"), F.count(target).alias("n")),
            "traits",
        )
        target_sum, ticket_count = group_stats.agg(F.sum("sum"), F.sum("n")).first()
        mean = ((target_sum or 0) + prior) / ((ticket_count or 0) + 1)
        residual_sum = F.sum(F.col("sum") - F.col("n") * F.col("estimate"))
        effect = (residual_sum / (F.sum("n") + SHRINKAGE_TICKETS)).alias("effect")
        group_stats = group_stats.withColumn("estimate", F.lit(mean))
        effect_dfs = []
        for name, feature in _categorical_features().items():
            effects = group_stats.groupBy(
                F.lit(name).alias("kind"), feature.alias("trait")
            ).agg(effect)
            effect_dfs.append(materialize(effects, "trait-effects"))
            group_stats = _add_effect(group_stats, feature, effect_dfs[-1])
        return cls(mean, reduce(DataFrame.union, effect_dfs))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model_df = read_parquet(spark, path)
        is_overall = F.col("kind") == _OVERALL
        return cls(
            model_df.filter(is_overall).first().effect, model_df.filter(~is_overall)
        )

    def save(self, path: str) -> None:
        """Write the model as a single Parquet table. Fails if ``path`` already exists."""
        single_row_df = self.effects.sparkSession.range(1, numPartitions=1)
        mean_df = single_row_df.select(F.lit(_OVERALL), F.lit(""), F.lit(self.mean))
        write_parquet(self.effects.union(mean_df), path, "error")

    def estimate(self, tickets: DataFrame) -> DataFrame:
        """Add ``estimate`` to export rows whose ``reported_at`` is a timestamp."""
        df = _with_weekday(tickets).withColumn("estimate", F.lit(self.mean))
        for name, feature in _categorical_features().items():
            df = _add_effect(df, feature, self.effects.filter(F.col("kind") == name))
        return df.select(*tickets.columns, "estimate")
