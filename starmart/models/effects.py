"""An additive model of categorical factors, fitted using only aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import HotKeys, Lookup
from starmart.session import materialize


@dataclass(frozen=True)
class Factor:
    """A categorical factor with one effect per combination of column values, including nulls.

    ``prior_rows`` is a pseudo-count that shrinks the effects of rare levels towards zero.
    """

    columns: tuple[str, ...]
    prior_rows: float

    def level(self) -> Column:
        """Return a row's factor level as a struct of the factor's columns."""
        return F.struct(*self.columns).alias("_level")


def target_aggregates(target: Column) -> list[Column]:
    """Return aggregate expressions for the non-null count and sum of the target."""
    return [F.count(target).alias("_rows"), F.sum(target).alias("_sum")]


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts a target as its global mean plus one effect per factor.

    Effects are stored in lookup tables rather than a coefficient vector, so a high-cardinality
    factor such as the store need not fit on one machine. Unseen levels have an effect of zero.
    """

    mean: float
    effects: tuple[tuple[Factor, Lookup], ...]

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, factors: Sequence[Factor]
    ) -> AdditiveModel:
        """Fit each factor sequentially to the residuals of the preceding factors.

        ``df`` is scanned once and aggregated to one row per combination of factor levels. Rows
        with a null target are ignored.
        """
        columns = dict.fromkeys(name for factor in factors for name in factor.columns)
        return cls.fit_cells(
            materialize(df.groupBy(*columns).agg(*target_aggregates(target))), factors
        )

    @classmethod
    def fit_cells(cls, agg_df: DataFrame, factors: Sequence[Factor]) -> AdditiveModel:
        """Like :meth:`fit`, for materialized data pre-aggregated with :func:`target_aggregates`."""
        agg_df = agg_df.filter("_rows > 0")
        model = cls(agg_df.agg(F.sum("_sum") / F.sum("_rows")).first()[0] or 0.0, ())
        residual_sum = F.sum(F.col("_sum") - F.col("_rows") * F.col("_estimate"))
        for factor in factors:
            effect = (residual_sum / (F.sum("_rows") + factor.prior_rows)).alias(
                "_effect"
            )
            effects_df = (
                model.estimate(agg_df, "_estimate").groupBy(factor.level()).agg(effect)
            )
            model = cls(
                model.mean, (*model.effects, (factor, Lookup(effects_df, "_level")))
            )
        return model

    def estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the predicted target in ``output_col``."""
        scored = df.withColumn(output_col, F.lit(self.mean))
        for factor, effect_lookup in self.effects:
            level = factor.level()
            hot_levels = HotKeys(df.select(level), "_level")
            scored = effect_lookup.join(scored.select("*", level), hot=hot_levels)
            scored = scored.withColumn(
                output_col, F.col(output_col) + F.zeroifnull("_effect")
            )
            scored = scored.drop("_level", "_effect")
        return scored
