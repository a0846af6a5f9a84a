"""Per-region ridge regression, fitted without collecting any region's rows.

Least squares needs only the sums of pairwise products (the Gram matrix). Spark computes these as
regular aggregates, and a pandas UDF solves each region's small system of normal equations.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RegionalRidge:
    """A linear model with an intercept, fitted separately for each region.

    Attributes:
        features: SQL expressions by feature name. They must be non-null and similarly scaled.
        label: the SQL expression to predict.
        penalty: the L2 regularisation strength. The intercept is not penalised.
    """

    features: Mapping[str, str]
    label: str
    penalty: float

    def fit(self, df: DataFrame) -> DataFrame:
        """Return each region's fitted ``weights`` (intercept first) and training statistics."""
        terms = ["1", *self.features.values(), self.label]
        terms_df = df.selectExpr(
            "region",
            *(f"CAST({term} AS DOUBLE) AS t{i}" for i, term in enumerate(terms)),
        )
        index_pairs = combinations_with_replacement(range(len(terms)), 2)
        stats_df = terms_df.groupBy("region").agg(
            F.count("*").alias("training_rows"),
            F.avg(f"t{len(terms) - 1}").alias("mean_label"),
            F.expr(
                f"array({', '.join(f'sum(t{i} * t{j})' for i, j in index_pairs)})"
            ).alias("products"),
        )
        fitted_df = stats_df.withColumn(
            "fit", _make_solver(len(terms), self.penalty)("products")
        )
        return fitted_df.select("region", "training_rows", "mean_label", "fit.*")

    def predict(self) -> Column:
        """Return the prediction column for rows joined to the result of :meth:`fit`."""
        terms = [
            f"weights[{i}] * ({term})"
            for i, term in enumerate(self.features.values(), 1)
        ]
        return F.expr(" + ".join(["weights[0]", *terms]))


def _make_solver(num_terms: int, penalty: float):
    """Build a pandas UDF that solves the normal equations and returns weights and training RMSE.

    The UDF is nested so that it is pickled by value, and executors need only NumPy and pandas.
    """

    @F.pandas_udf("weights array<double>, typical_error double")
    def solve(products: pd.Series) -> pd.DataFrame:
        row_idx, col_idx = np.triu_indices(num_terms)
        gram = np.zeros((len(products), num_terms, num_terms))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = np.stack(products)
        penalty_matrix = np.diag([0.0] + [penalty] * (num_terms - 2))
        weights = np.linalg.solve(
            gram[:, :-1, :-1] + penalty_matrix, gram[:, :-1, -1:]
        )[:, :, 0]

        residual_coeffs = np.hstack([-weights, np.ones((len(weights), 1))])
        squared_error = np.einsum(
            "ni,nij,nj->n", residual_coeffs, gram, residual_coeffs
        )
        rmse = np.sqrt(np.maximum(squared_error, 0.0) / gram[:, 0, 0])
        return pd.DataFrame({"weights": list(weights), "typical_error": rmse})

    return solve
