"""Sale price prediction from location and building attributes.

Log price per square foot is modelled as a sum of effects, each fitted in turn on the residuals of
the earlier ones. An effect is a lookup table with one row per group, so the model scales to every
block in the city. Each is fitted by a single aggregation with partial sums before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.functions.real_estate import price_per_sqft
from bricktape.functions.stats import clip
from bricktape.operators.joins import Lookup
from bricktape.plans.property_market import (
    FIRST_NEW_CONSTRUCTION_YEAR,
    LAST_PLACEHOLDER_YEAR,
    LAST_PREWAR_YEAR,
)

EFFECT_GROUPS = (
    ("borough",),
    ("borough", "neighborhood"),
    ("building_class_category", "size_band"),
    ("era", "period"),
    ("borough", "block"),
)

# Residuals are clipped here, at about a factor of two, to limit the influence of non-market prices.
_RESIDUAL_CAP = 0.75
# Every group is fitted as if it had this many more sales at effect 0, shrinking small groups to 0.
_PRIOR_SAMPLE_SIZE = 3


@dataclass(frozen=True)
class PriceModel:
    """An intercept and the group effects fitted so far. Unseen groups have effect 0."""

    last_day: date
    base: float
    effects: Sequence[Lookup] = ()

    @classmethod
    def fit(cls, sales: DataFrame, before: date) -> "PriceModel":
        """Train on sales before the given date. ``sales`` should be a stored table or checkpoint."""
        training_sales = sales.filter(F.col("sale_date") < before)
        actual = F.ln(price_per_sqft())
        model = cls(
            before - timedelta(days=1),
            training_sales.agg(F.avg(actual)).first()[0] or 0.0,
        )
        residual = clip(actual - F.col("expected"), _RESIDUAL_CAP)
        effect = (F.sum(residual) / (F.count("*") + _PRIOR_SAMPLE_SIZE)).alias("effect")
        for group_keys in EFFECT_GROUPS:
            effect_lookup = Lookup(
                model._with_expected(training_sales).groupBy(*group_keys).agg(effect),
                group_keys,
            )
            model = replace(model, effects=(*model.effects, effect_lookup))
        return model

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price`` and ``price_ratio`` (actual price / predicted price)."""
        predicted = F.col("gross_sqft") * F.exp("expected")
        return self._with_expected(sales).select(
            *sales.columns,
            predicted.alias("predicted_price"),
            (F.col("sale_price") / predicted).alias("price_ratio"),
        )

    def _with_expected(self, sales: DataFrame) -> DataFrame:
        """Add ``expected`` log price per square foot. Sales after ``last_day`` use its month."""
        year = F.col("year_built")
        era = (
            F.when(year >= FIRST_NEW_CONSTRUCTION_YEAR, "new")
            .when(year > LAST_PREWAR_YEAR, "postwar")
            .when(year > LAST_PLACEHOLDER_YEAR, "prewar")
        )
        df = sales.withColumns(
            {
                "size_band": F.floor(F.log2("gross_sqft")),
                "era": era,
                "period": F.trunc(F.least("sale_date", F.lit(self.last_day)), "month"),
                "expected": F.lit(self.base),
            }
        )
        for effect_lookup in self.effects:
            expected = F.col("expected") + F.coalesce("effect", F.lit(0.0))
            df = (
                effect_lookup.attach_to(df, "left")
                .withColumn("expected", expected)
                .drop("effect")
            )
        return df
