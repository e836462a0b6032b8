"""Bin features once per fit, so that all trees share the same candidate splits."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numbers import draw
from cardrisk.models.scoring import to_list_array
from cardrisk.models.trees import FeatureArrays, to_feature_arrays

SAMPLE_ROWS = 100_000
MISSING_CODE = 0


@dataclass(frozen=True)
class BinnedInput:
    """A binned feature for the tree learner. A value's bin index is the number of `edges` below it.

    A feature with missing values appears twice, once with them in the lowest bin and once in the highest. The variant
    that a split selects determines the default direction for missing values at that split.
    """

    feature: int
    edges: np.ndarray
    missing_bin: int

    def split(self, max_bin: float) -> tuple[int, float, bool]:
        """Convert the split bin <= `max_bin` to its stored form: (feature, inclusive threshold, missing_left)."""
        return (
            self.feature,
            float(self.edges[int(max_bin)]),
            self.missing_bin <= max_bin,
        )

    def coded_split(self, max_bin: float) -> tuple[int, int, bool]:
        """Like `split`, but for rows encoded by `encode_bins`: the threshold is the largest code that goes left."""
        return self.feature, int(max_bin) + 1, self.missing_bin <= max_bin

    def bins(self, codes: FeatureArrays) -> np.ndarray:
        """Return this feature's bin indices for rows encoded by `encode_bins`."""
        feature_codes = codes[self.feature].astype(np.int16)
        return np.where(
            feature_codes == MISSING_CODE, self.missing_bin, feature_codes - 1
        )


def plan_bins(
    df: DataFrame, row_count: int, has_missing: Sequence[bool], bins: int
) -> list[BinnedInput]:
    """Compute at most `bins` equal-frequency bins for each feature in the `inputs` array column.

    Edges are estimated from about `SAMPLE_ROWS` of the `row_count` rows. Sampling is by `id`, so it does not depend
    on partitioning.
    """
    sample = (
        df.filter(F.pmod(draw(0, "id"), F.lit(row_count)) < SAMPLE_ROWS)
        .select("inputs")
        .toArrow()
    )
    binned_inputs = []
    for feature, values in enumerate(
        to_feature_arrays(sample["inputs"].combine_chunks())
    ):
        values = values[np.isfinite(values)]
        inner_edges = np.unique(values)
        if len(inner_edges) > bins - 3:
            inner_edges = np.quantile(
                values, np.linspace(0, 1, bins - 1)[1:-1], method="lower"
            )
        edges = np.unique([-sys.float_info.max, *inner_edges, sys.float_info.max])
        if has_missing[feature] or not len(values):
            missing_bins = [0, len(edges)]
        else:
            missing_bins = [
                int(np.searchsorted(edges, np.quantile(values, 0.5, method="lower")))
            ]
        binned_inputs += [
            BinnedInput(feature, edges, missing_bin) for missing_bin in missing_bins
        ]
    return binned_inputs


def encode_bins(inputs: Column, binned_inputs: Sequence[BinnedInput]) -> Column:
    """Encode each feature value as its bin index plus one, or as `MISSING_CODE` if it is missing."""
    edges = {binned.feature: binned.edges for binned in binned_inputs}

    @F.arrow_udf("array<smallint>")
    def encode(vectors: pa.Array) -> pa.Array:
        feature_codes = (
            np.where(
                np.isnan(values),
                MISSING_CODE,
                np.searchsorted(edges[feature], values) + 1,
            )
            for feature, values in enumerate(to_feature_arrays(vectors))
        )
        return to_list_array([codes.astype(np.int16) for codes in feature_codes])

    return encode(inputs)
