"""Select a suitable drift test for each column shared by two datasets and summarize the results."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from cardrisk.operators import distances
from cardrisk.operators.condensing import (
    compute_condensed_counts,
    where_sides_may_cross,
)
from cardrisk.operators.drift import (
    COLUMN_GROUP_KEYS,
    DriftRules,
    add_missing_column_rows,
    compute_paired_counts,
)
from cardrisk.runtime import run_concurrently, stage
from cardrisk.schemas import DataError

# Sums that differ only by floating-point error must be treated as ties in a rank test.
_RANK_TEST_DECIMALS = 9


def _column_name_in(columns: Sequence[str]) -> Column:
    return F.col("column_name").isin(list(columns))


def _union_counts_as_strings(
    numeric_counts: DataFrame, string_counts: DataFrame
) -> DataFrame:
    """Union numeric and string paired counts, casting the numeric values to strings."""
    return (
        numeric_counts.withColumn("value", F.col("value").cast("string"))
        .select(*string_counts.columns)
        .union(string_counts)
    )


class DatasetComparison:
    """Compare a baseline and a current dataset on the deduplicated `requested_columns` present in both.

    Each column is classified as numeric, temporal or otherwise categorical. Date and timestamp columns are expected
    to change between datasets, so they are never tested.
    """

    def __init__(
        self,
        baseline: DataFrame,
        current: DataFrame,
        requested_columns: Iterable[str],
        rules: DriftRules = DriftRules(),
    ) -> None:
        self.baseline = baseline
        self.current = current
        self.rules = rules
        dtypes = {
            field.name: field.dataType
            for field in baseline.schema
            if field.name in current.columns
        }
        self.columns = [
            name for name in dict.fromkeys(requested_columns) if name in dtypes
        ]
        self.numeric = [
            name for name in self.columns if isinstance(dtypes[name], NumericType)
        ]
        self.times = [
            name
            for name in self.columns
            if isinstance(dtypes[name], TimestampNTZType | TimestampType | DateType)
        ]
        self.categorical = [
            name for name in self.columns if name not in self.numeric + self.times
        ]
        if not self.numeric and not self.categorical:
            raise DataError(
                "the baseline and the current table have no column to compare"
            )
        self.baseline_rows = baseline.count()
        self.has_large_baseline = self.baseline_rows > rules.small_baseline_rows

    def profiles(self) -> DataFrame:
        """Return each column's position, sample sizes, exact distinct count and selected test `method`."""
        numeric_counts = compute_paired_counts(
            self.baseline, self.current, self.numeric
        )
        string_counts = compute_paired_counts(
            self.baseline, self.current, self.categorical + self.times, as_text=True
        )
        return self._choose_methods(
            _union_counts_as_strings(numeric_counts, string_counts)
        )

    def verdicts(self) -> DataFrame:
        """Return one row per tested column with its method, score and drift flag, plus the dataset-level result."""
        numeric_counts, categorical_counts = run_concurrently(
            self.baseline.sparkSession, [self._count_numbers, self._count_categories]
        )
        all_counts = _union_counts_as_strings(numeric_counts, categorical_counts)
        methods_df = stage(
            self._choose_methods(all_counts).filter(F.isnotnull("method"))
        )
        test_results = [
            self._test(
                method,
                (
                    numeric_counts if method in ("wasserstein", "ks") else all_counts
                ).filter(_column_name_in(columns)),
            )
            for method, columns in methods_df.groupBy("method")
            .agg(F.sort_array(F.collect_list("column_name")))
            .collect()
        ]
        result_struct = F.struct(
            "column_name", "method", "n_baseline", "n_current", "drift_score", "drifted"
        )
        return (
            methods_df.join(
                F.broadcast(reduce(DataFrame.union, test_results)),
                "column_name",
                "left",
            )
            .fillna(False, ["drifted"])
            .agg(
                F.collect_list(result_struct).alias("verdicts"),
                F.avg(F.col("drifted").cast("int")).alias("drift_share"),
            )
            .select(F.inline("verdicts"), "drift_share")
            .withColumn(
                "dataset_drift", F.col("drift_share") >= self.rules.dataset_share
            )
        )

    def _count_numbers(self) -> DataFrame:
        if not self.has_large_baseline:
            return stage(
                compute_paired_counts(self.baseline, self.current, self.numeric)
            )
        options = {
            "few_values": self.rules.discrete_values,
            "baseline_rows": self.baseline_rows,
        }
        return compute_condensed_counts(
            self.baseline, self.current, self.numeric, where_sides_may_cross, **options
        )

    def _count_categories(self) -> DataFrame:
        return stage(
            compute_paired_counts(
                self.baseline, self.current, self.categorical, as_text=True
            )
        )

    def _choose_methods(self, counts: DataFrame) -> DataFrame:
        n_distinct = F.col("n_distinct")
        is_discrete = _column_name_in(self.categorical) | (
            n_distinct <= self.rules.discrete_values
        )
        if self.has_large_baseline:
            method = F.when(is_discrete, "jensen_shannon").otherwise("wasserstein")
        else:
            method = (
                F.when(~is_discrete, "ks")
                .when(n_distinct <= 2, "z")
                .otherwise("chi_square")
            )
        column_stats = counts.groupBy("column_name").agg(
            *distances.sample_size_aggs(), F.count("*").alias("n_distinct")
        )
        return add_missing_column_rows(column_stats, self.columns).select(
            "column_name",
            "n_baseline",
            "n_current",
            F.array_position(F.lit(self.columns), F.col("column_name"))
            .cast("int")
            .alias("column_no"),
            n_distinct,
            F.when(~_column_name_in(self.times), method).alias("method"),
        )

    def _test(self, method: str, counts: DataFrame) -> DataFrame:
        """Apply `method` to each column in `counts` and return `column_name`, `drift_score` and `drifted`."""
        match method:
            case "wasserstein":
                results = distances.wasserstein_distance(counts, COLUMN_GROUP_KEYS)
            case "jensen_shannon":
                results = distances.jensen_shannon(
                    counts, COLUMN_GROUP_KEYS, len(self.columns)
                )
            case "ks":
                by_rounded_value = counts.groupBy(
                    "column_name", F.round("value", _RANK_TEST_DECIMALS).alias("value")
                )
                rounded_counts = by_rounded_value.agg(
                    *(F.sum(name).alias(name) for name in ("in_baseline", "in_current"))
                )
                results = distances.ks_test(stage(rounded_counts), COLUMN_GROUP_KEYS)
            case "chi_square":
                results = distances.chi_square_test(
                    counts, COLUMN_GROUP_KEYS, len(self.columns)
                )
            case "z":
                results = distances.binary_z_test(counts, COLUMN_GROUP_KEYS)
            case _:
                raise ValueError(f"unknown drift method {method!r}")
        if "p_value" in results.columns:
            drift_exprs = {
                "drift_score": F.col("p_value"),
                "drifted": self.rules.significant(),
            }
        else:
            drift_exprs = {"drifted": self.rules.too_far()}
        return results.withColumns(drift_exprs).select(
            "column_name", "drift_score", "drifted"
        )
