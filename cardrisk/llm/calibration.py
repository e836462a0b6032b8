"""Shared classifier utilities: label cleaning and isotonic calibration of raw scores."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import numeric_array_lit
from cardrisk.functions.numbers import clamp

# Raw scores are fitted to 0/1 targets but may fall outside [0, 1]. They are quantized into bins of width 0.001.
_LOWEST, _HIGHEST, _STEPS = -0.5, 1.5, 2000


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` per `doc_id`: 1 if any of its rows has a 1 in `column`, else 0. Drops rows with nulls."""
    non_null_df = labels.select(
        "doc_id", (F.col(column).cast("int") == 1).cast("int").alias("label")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def _quantize_score(raw_score: Column) -> Column:
    return F.round(
        (clamp(raw_score, _LOWEST, _HIGHEST) - _LOWEST)
        * (_STEPS / (_HIGHEST - _LOWEST))
    ).cast("int")


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing mapping from raw score bin to the probability of label 1."""

    probabilities: Sequence[float]

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "Isotonic":
        """Fit to the `raw` and `label` columns by pooling adjacent violators. Empty input maps every score to 0.5.

        Rows are aggregated per bin first, which bounds the data collected to the driver. Probabilities are linearly
        interpolated between pool centres, which preserves the ranking of scores that a step function would tie.
        """
        bin_counts = (
            scored_df.groupBy(_quantize_score(F.col("raw")))
            .agg(F.count("*"), F.sum("label"))
            .collect()
        )
        pools = []
        for bin_index, n_rows, n_positives in sorted(bin_counts):
            pool = np.array([n_rows, n_positives, bin_index * n_rows], np.float64)
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool += pools.pop()
            pools.append(pool)
        n_rows, n_positives, bin_index_sums = np.transpose(pools or [[2.0, 1.0, 0.0]])
        return cls(
            np.interp(
                np.arange(_STEPS + 1), bin_index_sums / n_rows, n_positives / n_rows
            ).tolist()
        )

    def probability(self, raw_score: Column) -> Column:
        """Return the calibrated probability for `raw_score`."""
        return F.get(numeric_array_lit(self.probabilities), _quantize_score(raw_score))
