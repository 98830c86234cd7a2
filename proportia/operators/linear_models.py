"""Serialize and load linear models, and score them with column expressions."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    exp,
    get,
    inline,
    lit,
    transform,
    when,
    zip_with,
)

from proportia.functions.columns import nested_literal, let, make_struct
from proportia.functions.numeric import (
    array_sum,
    finite_or_null,
    is_finite,
    linear_form,
)
from proportia.runtime import collect_small, create_small_df
from proportia.sources.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)

INTERCEPT = "intercept"


class Term(NamedTuple):
    """A linear model term: `coefficient * (feature - mean) / scale`."""

    feature: str
    mean: float
    scale: float
    coefficient: float


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a sum of terms."""

    intercept: float
    terms: Sequence[Term]

    def value(self, df: DataFrame) -> Column:
        """Return the linear predictor; non-finite if a feature column or value is missing."""
        if self.absent_features(df):
            return lit(math.nan)
        return linear_form(
            [term.feature for term in self.terms],
            [term.mean for term in self.terms],
            [term.coefficient / term.scale for term in self.terms],
            self.intercept,
        )

    def absent_features(self, df: DataFrame) -> set[str]:
        """Return the features that are missing from `df` or are not of type double."""
        double_cols = {name for name, data_type in df.dtypes if data_type == "double"}
        return {term.feature for term in self.terms} - double_cols


StoredModels = Mapping[str, Mapping[str, LinearModel]]


def load_models(weights_df: DataFrame, kind: str) -> StoredModels:
    """Load models of one kind from a `model_weights` table, keyed by name, then sorted outcome."""
    intercepts = defaultdict(float)
    terms = defaultdict(list)
    for row in sorted(
        collect_small(weights_df.filter(col("model_kind") == kind), "model weights")
    ):
        model_terms = terms[row.model_name, row.outcome]
        if row.feature == INTERCEPT:
            intercepts[row.model_name, row.outcome] += row.coefficient
        else:
            scale = row.feature_scale or 1.0
            model_terms.append(
                Term(row.feature, row.feature_mean, scale, row.coefficient)
            )
    models = defaultdict(dict)
    for (name, outcome), model_terms in terms.items():
        models[name][outcome] = LinearModel(
            intercepts[name, outcome], tuple(model_terms)
        )
    return dict(models)


def to_weights_table(spark: SparkSession, models: StoredModels, kind: str) -> DataFrame:
    """Serialize models to a `model_weights` DataFrame that `load_models` can read back."""
    rows = [
        (name, kind, outcome, *term)
        for name, outcomes in models.items()
        for outcome, model in outcomes.items()
        for term in (Term(INTERCEPT, 0.0, 1.0, model.intercept), *model.terms)
    ]
    return create_small_df(spark, rows, TABLE_SCHEMAS["model_weights"])


def find_missing_features(df: DataFrame, models: StoredModels) -> dict[str, list[str]]:
    """Return the features missing from `df` by model, logging a warning for each affected model."""
    missing_by_model = {}
    for name, outcomes in models.items():
        if missing := sorted(
            {f for model in outcomes.values() for f in model.absent_features(df)}
        ):
            log.warning(
                "model %s cannot score any row without %s", name, ", ".join(missing)
            )
            missing_by_model[name] = missing
    return missing_by_model


def predict_linear(
    df: DataFrame, models: Mapping[str, LinearModel], label_col: str
) -> DataFrame:
    """Return `predicted` and its `residual` against `label_col` per input row and `model_name`."""
    structs = [
        make_struct(model_name=lit(n), predicted=m.value(df)) for n, m in models.items()
    ]
    predictions = array(*structs).cast(
        "array<struct<model_name: string, predicted: double>>"
    )
    return (
        df.select("*", inline(predictions))
        .withColumn("predicted", finite_or_null("predicted"))
        .withColumn("residual", finite_or_null(label_col) - col("predicted"))
    )


def _softmax(classes: Column, margins: Column) -> Column:
    def normalize(exp_margins: Column) -> Column:
        return let(
            array_sum(exp_margins),
            lambda total: zip_with(
                classes,
                exp_margins,
                lambda label, x: make_struct(class_label=label, probability=x / total),
            ),
        )

    exp_margins = let(
        array_max(margins),
        lambda max_margin: transform(margins, lambda m: exp(m - max_margin)),
    )
    return let(exp_margins, normalize)


def with_class_probabilities(df: DataFrame, candidates: Column) -> DataFrame:
    """Explode `candidates`, an array of (..., `classes`, `margins`), and apply softmax to each.

    The margins are replaced by `probabilities`, an array of (class_label, probability), and the
    `predicted` class. Ties go to the first class, large margins do not overflow, and any non-finite
    margin makes both outputs null. Passing the margins through a generator prevents a downstream
    filter from recomputing them.
    """
    classes = col("classes")
    margins = col("margins")
    all_finite = is_finite(array_min(margins)) & is_finite(array_max(margins))
    predicted_class = get(
        classes, array_position(margins, array_max(margins)).cast("int") - 1
    )
    outputs = {
        "probabilities": _softmax(classes, margins),
        "predicted": predicted_class,
    }
    return (
        df.select("*", inline(candidates))
        .withColumns({name: when(all_finite, expr) for name, expr in outputs.items()})
        .drop("classes", "margins")
    )


def class_candidates(df: DataFrame, models: StoredModels) -> Column:
    """Build the array of (`model_name`, `classes`, `margins`) for `with_class_probabilities`."""
    structs = [
        make_struct(
            model_name=lit(name),
            classes=nested_literal(list(outcomes), "array<string>"),
            margins=array(*[model.value(df) for model in outcomes.values()]),
        )
        for name, outcomes in models.items()
    ]
    array_type = "array<struct<model_name: string, classes: array<string>, margins: array<double>>>"
    return array(*structs).cast(array_type)
