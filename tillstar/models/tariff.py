"""Estimate the shipping tariff by ordinary least squares."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tillstar.analytics.logistics import get_shipped_units
from tillstar.operators.frames import create_literal_df
from tillstar.sources.shop import Shop

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_RANK_TOLERANCE = 1e-10


def fit_shipping_tariff(shop: Shop) -> DataFrame:
    """Regress an item's shipping cost on its weight in kilograms, its price and a cross-state indicator."""
    units = get_shipped_units(shop).join(
        shop.products.select("product_id", "product_weight_g"), "product_id"
    )
    examples = units.selectExpr(
        "product_weight_g / 1000 AS weight_kg",
        "price",
        "double(lower(seller_state) != lower(customer_state)) AS cross_state",
        "shipping_cost",
    )
    return fit_least_squares(
        examples, ["weight_kg", "price", "cross_state"], "shipping_cost"
    )


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Regress ``target`` on an intercept and ``features``, skipping rows with missing values.

    Returns one row per ``term`` with its ``coefficient``; all coefficients are null if the solution is not unique.
    Spark computes the means and covariances in one pass, leaving one equation per feature to solve on the driver.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, all_features_vary, means, moments = (
        examples.dropna(subset=columns)
        .selectExpr(
            "count(*)",
            " AND ".join(f"min({feature}) < max({feature})" for feature in features),
            f"array({', '.join(f'avg({column})' for column in columns)})",
            f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in index_pairs)})",
        )
        .first()
    )

    coefficients: list[float | None] = [None] * len(columns)
    if all_features_vary:
        covariance = np.zeros((len(columns), len(columns)))
        for (i, j), moment in zip(index_pairs, moments):
            covariance[i, j] = covariance[j, i] = moment
        stddevs = np.sqrt(covariance.diagonal()[:-1])
        correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation)[0] > _RANK_TOLERANCE:
            slopes = (
                np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
            )
            coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
    rows = [
        (term, coefficient, row_count)
        for term, coefficient in zip(["intercept", *features], coefficients)
    ]
    return create_literal_df(
        examples.sparkSession,
        rows,
        "term string, coefficient double, training_rows bigint",
    )
