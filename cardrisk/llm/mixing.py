"""Resample a corpus to target token shares along several dimensions at once, using iterative proportional fitting.

Tokens are summed per stratum, i.e. per combination of source, language and topic. Raking (Deming and Stephan, 1940)
then fits one factor per value of each dimension so that all marginal targets are met together. A document's sampling
rate is the product of its factors. With explicit targets, sampling is a projection and needs no join. Temperature
sampling assigns a target to every value in the corpus, regardless of cardinality, so its rates are stored in a lookup
table that is joined to the documents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import double_array_lit, let, quoted
from cardrisk.functions.numbers import draw, or_zero
from cardrisk.llm.texts import sanitize_text, split_words
from cardrisk.operators.frames import unique_column_name, with_column_evaluated_once
from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import stage
from cardrisk.schemas import DataError

# Catch-all category for nulls and values without an explicit target.
OTHER = "*"
GENERAL = "general"
# Maximum number of strata to rake in memory on the driver.
MAX_CELLS = 1_000_000

# Keywords used for topic classification.
TOPIC_WORDS = {
    "code": "api compiler function import password python server software token variable".split(),
    "finance": "bank credit dividend fraud inflation invoice loan payment revenue tax".split(),
    "health": "cancer clinic diagnosis disease doctor patient surgery symptoms therapy vaccine".split(),
    "law": "contract copyright court liability license licensed plaintiff rights statute warranty".split(),
    "science": "equation experiment genome hypothesis molecule particle physics protein species theorem".split(),
}

# Exponent applied to each value's token share: 1 preserves the corpus distribution and 0 makes it uniform.
TEMPERING_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.9}

_MAX_SWEEPS = 500
_TOLERANCE = 1e-10

Targets = Mapping[str, Mapping[str, float]]


def with_token_count_and_topic(
    docs_df: DataFrame, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Add `n_tokens` (the word count) and `topic` (the topic with the most keyword matches, or `GENERAL` if none).

    Ties are broken alphabetically.
    """

    def classify_topic(matches: Column) -> Column:
        def rank_topic(name: str) -> Column:
            count = F.size(
                F.filter(matches, lambda word: word.isin(list(topic_words[name])))
            )
            return F.struct((-count).alias("rank"), F.lit(name).alias("name"))

        return F.when(
            F.size(matches) > 0,
            F.array_min(F.array(*map(rank_topic, topic_words)))["name"],
        ).otherwise(GENERAL)

    def build_profile(words: Column) -> Column:
        matches = F.filter(
            words,
            lambda word: word.isin(
                [keyword for keywords in topic_words.values() for keyword in keywords]
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_tokens"),
            let(matches, classify_topic).alias("topic"),
        )

    profile_col = unique_column_name(docs_df, "profile")
    profiled_df = with_column_evaluated_once(
        docs_df, profile_col, let(split_words(sanitize_text()), build_profile)
    )
    return profiled_df.withColumns(
        {field: F.col(profile_col)[field] for field in ("n_tokens", "topic")}
    ).drop(profile_col)


def sum_tokens_by_stratum(docs_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum `n_tokens` grouped by `dimensions`, treating null and negative counts as 0."""
    return docs_df.groupBy(*map(quoted, dimensions)).agg(
        F.sum(F.greatest("n_tokens", F.lit(0))).alias("n_tokens")
    )


def _value(dimension: str) -> Column:
    return F.coalesce(F.col(quoted(dimension)).cast("string"), F.lit(OTHER))


def _value_index(dimension: str, values: Sequence[str]) -> Column:
    """Return the index of a row's value in `values`. Unlisted values map to index 0, which must be `OTHER`."""
    return F.greatest(
        F.array_position(F.lit(list(values)), _value(dimension)) - 1, F.lit(0)
    ).cast("int")


def sample_copy_count(rate: Column, seed: int = 42) -> Column:
    """Return the number of copies of a document to sample, by stochastic rounding of `rate`.

    The random draw is keyed on `doc_id`, so duplicate rows get the same draw, as do all rows with a null id.
    """
    uniform_draw = F.shiftrightunsigned(draw(seed, "doc_id"), 11) / 2.0**53
    return F.floor(rate + uniform_draw).cast("int")


def _replicate_rows(docs_df: DataFrame, copies: Column) -> DataFrame:
    copy_col = unique_column_name(docs_df, "copy")
    return docs_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(copy_col)


@dataclass(frozen=True)
class Mixture:
    """Fitted log factors for the values of each dimension (`OTHER` first), and the maximum sampling rate."""

    log_factors: Mapping[str, Mapping[str, float]]
    max_rate: float

    @classmethod
    def rake(
        cls,
        cells: DataFrame,
        targets: Targets,
        token_share: float,
        max_rate: float = 1.0,
    ) -> "Mixture":
        """Fit the factors for a sample containing `token_share` times the tokens in `cells`.

        `targets` holds unnormalised weights for each dimension's values. Unlisted values fall under `OTHER`, which is
        excluded unless it has a weight. A `max_rate` above 1 allows oversampling. A value with too few tokens is capped
        at `max_rate` and the shortfall is redistributed to the others. If dimensions conflict, the first takes priority.
        """
        weights = {
            dimension: {OTHER: 0.0} | dict(target)
            for dimension, target in targets.items()
        }
        if min(token_share, max_rate) <= 0 or any(
            w < 0 for target in weights.values() for w in target.values()
        ):
            raise ValueError(
                "token_share and max_rate must be positive, and no weight may be negative"
            )
        keys = [
            _value_index(dimension, values).alias(f"key{i}")
            for i, (dimension, values) in enumerate(weights.items())
        ]
        table = (
            cells.groupBy(*keys)
            .agg(or_zero(F.sum("n_tokens")))
            .limit(MAX_CELLS + 1)
            .toArrow()
        )
        if len(table) > MAX_CELLS:
            raise DataError(
                f"the targets tell more than {MAX_CELLS} combinations of values apart"
            )
        table = table.sort_by([(name, "ascending") for name in table.column_names[:-1]])
        *value_indices, tokens = (column.to_numpy() for column in table.columns)
        weight_arrays = [
            np.array(list(target.values()), np.float64) for target in weights.values()
        ]
        log_factors = _rake(
            tokens.astype(np.float64),
            value_indices,
            weight_arrays,
            token_share * tokens.sum(),
            max_rate,
        )
        return cls(
            {
                name: dict(zip(weights[name], logs.tolist()))
                for name, logs in zip(weights, log_factors)
            },
            max_rate,
        )

    def rate(self) -> Column:
        """Return the expected number of copies of a document. Up to 1, this is its inclusion probability."""
        log_terms = (
            F.get(double_array_lit(logs.values()), _value_index(name, logs))
            for name, logs in self.log_factors.items()
        )
        return F.least(F.exp(sum(log_terms)), F.lit(float(self.max_rate)))

    def copies(self, seed: int = 42) -> Column:
        """Return the number of copies of a document to sample; see `sample_copy_count`."""
        return sample_copy_count(self.rate(), seed)

    def sample(self, docs_df: DataFrame, seed: int = 42) -> DataFrame:
        """Sample the documents, returning one row per sampled copy."""
        return _replicate_rows(docs_df, self.copies(seed))


def _allocate_with_caps(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, limiting each amount to its cap and redistributing the excess."""
    amounts = np.zeros(len(weights))
    is_uncapped = weights > 0
    while is_uncapped.any():
        amounts[is_uncapped] = (
            weights[is_uncapped]
            * (total - amounts[~is_uncapped].sum())
            / weights[is_uncapped].sum()
        )
        if not (exceeds_cap := amounts > caps).any():
            break
        amounts[exceeds_cap], is_uncapped[exceeds_cap] = caps[exceeds_cap], False
    return amounts


def _rake(
    tokens: np.ndarray,
    value_indices: list[np.ndarray],
    weights: list[np.ndarray],
    total: float,
    max_rate: float,
) -> list[np.ndarray]:
    log_factors = [np.where(w > 0, 0.0, -np.inf) for w in weights]
    capacity = (
        max_rate
        * tokens
        * np.isfinite(sum(logs[idx] for logs, idx in zip(log_factors, value_indices)))
    )
    marginals = [
        _allocate_with_caps(w, np.bincount(idx, capacity, len(w)), total)
        for w, idx in zip(weights, value_indices)
    ]

    def update_factors(dimension: int) -> float:
        rates = np.exp(
            np.minimum(
                sum(logs[idx] for logs, idx in zip(log_factors, value_indices)),
                math.log(max_rate),
            )
        )
        target = marginals[dimension]
        actual = np.maximum(
            np.bincount(value_indices[dimension], tokens * rates, len(target)),
            np.finfo(float).tiny,
        )
        steps = np.log(target[target > 0]) - np.log(actual[target > 0])
        log_factors[dimension][target > 0] += steps
        return np.abs(steps).max(initial=0.0)

    _sweep_until_converged(update_factors, len(log_factors))
    return log_factors


def _sweep_until_converged(update_fn: Callable[[int], float], count: int) -> None:
    """Update all `count` dimensions in turn until convergence, then only the first so that it takes priority."""
    for dimensions in (range(count)[::-1], [0]):
        for _ in range(_MAX_SWEEPS):
            if max([update_fn(dimension) for dimension in dimensions]) < _TOLERANCE:
                break


@dataclass(frozen=True)
class TemperedMixture:
    """Per-stratum sampling rates. `rates` has one column for each of `dimensions`, followed by the rate."""

    dimensions: Sequence[str]
    rates: DataFrame

    def with_rate(self, docs_df: DataFrame, name: str = "rate") -> DataFrame:
        """Add each document's sampling probability, which is 0 for strata not seen during fitting."""
        join_keys = {
            unique_column_name(docs_df, f"key{i}"): _value(dimension)
            for i, dimension in enumerate(self.dimensions)
        }
        lookup_col = unique_column_name(docs_df, f"{name.lower()}_found")
        joined_df = join_lookup_table(
            docs_df.withColumns(join_keys),
            self.rates.toDF(*join_keys, lookup_col),
            list(join_keys),
            "left",
        )
        return joined_df.withColumn(name, or_zero(F.col(lookup_col))).drop(
            *join_keys, lookup_col
        )

    def sample(self, docs_df: DataFrame, seed: int = 42) -> DataFrame:
        """Sample the documents at the fitted rates."""
        rate_col = unique_column_name(docs_df, "rate")
        return _replicate_rows(
            self.with_rate(docs_df, rate_col), sample_copy_count(F.col(rate_col), seed)
        ).drop(rate_col)


def tempered_targets(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Return each `value` of the dimension with its `n_tokens` and `weight` (`n_tokens ** exponent`, or 0 if no tokens)."""
    totals_df = cells.groupBy(_value(dimension).alias("value")).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    return totals_df.withColumn(
        "weight",
        F.when(F.col("n_tokens") > 0, F.pow("n_tokens", float(exponent))).otherwise(
            0.0
        ),
    )


def tempered_mixture(
    docs_df: DataFrame,
    exponents: Mapping[str, float] = TEMPERING_EXPONENTS,
    token_share: float = 0.5,
) -> TemperedMixture:
    """Fit a mixture that flattens each dimension in `exponents`. `docs_df` must have those columns and `n_tokens`.

    Every value gets its own target, fitted as in `Mixture.rake`. Above `MAX_CELLS` strata, raking is distributed,
    which gives the same rates but runs Spark jobs for every step.
    """
    if token_share <= 0:
        raise ValueError("token_share must be positive")
    key_exponents = {
        f"key{i}": exponent for i, exponent in enumerate(exponents.values())
    }
    cells = stage(
        sum_tokens_by_stratum(
            docs_df.select(*map(_value, exponents), "n_tokens").toDF(
                *key_exponents, "n_tokens"
            ),
            list(key_exponents),
        )
    )
    num_cells, total_tokens = cells.agg(
        F.count("*"), or_zero(F.sum("n_tokens"))
    ).first()
    if not total_tokens:
        return TemperedMixture(
            list(exponents), cells.select(*key_exponents, F.lit(0.0).alias("rate"))
        )
    targets = {
        key: tempered_targets(cells, key, exponent)
        for key, exponent in key_exponents.items()
    }
    compute_rates = (
        _compute_rates_in_memory
        if num_cells <= MAX_CELLS
        else _compute_rates_distributed
    )
    return TemperedMixture(
        list(exponents),
        stage(compute_rates(cells, targets, token_share * total_tokens)),
    )


def _compute_rates_in_memory(
    cells: DataFrame, targets: Mapping[str, DataFrame], total: float
) -> DataFrame:
    table = cells.toArrow().sort_by([(key, "ascending") for key in targets])
    target_tables = {
        key: target_df.toArrow().sort_by("value") for key, target_df in targets.items()
    }
    value_indices = [
        pc.index_in(table[key], target["value"]).to_numpy()
        for key, target in target_tables.items()
    ]
    weights = [target["weight"].to_numpy() for target in target_tables.values()]
    log_factors = _rake(
        table["n_tokens"].to_numpy().astype(np.float64),
        value_indices,
        weights,
        total,
        1.0,
    )
    rates = np.exp(
        np.minimum(sum(logs[idx] for logs, idx in zip(log_factors, value_indices)), 0.0)
    )
    return cells.sparkSession.createDataFrame(
        table.select(list(targets)).append_column("rate", pa.array(rates))
    )


def _compute_rates_distributed(
    cells: DataFrame, targets: Mapping[str, DataFrame], total: float
) -> DataFrame:
    """Compute rates with a distributed version of `_rake` that keeps each dimension's targets and factors in a DataFrame."""
    keys = list(targets)
    factors = {
        key: stage(_compute_capped_targets(df, total).withColumn("log", F.lit(0.0)))
        for key, df in targets.items()
    }
    row_counts = {key: factor_df.count() for key, factor_df in factors.items()}

    def compute_rates() -> DataFrame:
        df = cells
        for key, factor_df in factors.items():
            df = join_lookup_table(
                df,
                factor_df.select("value", "log").toDF(key, f"{key}_log"),
                [key],
                table_rows=row_counts[key],
            )
        return df.withColumn(
            "rate", F.exp(F.least(sum(F.col(f"{key}_log") for key in keys), F.lit(0.0)))
        )

    def update_factors(dimension: int) -> float:
        key = keys[dimension]
        marginals_df = (
            compute_rates()
            .groupBy(key)
            .agg(F.sum(F.col("n_tokens") * F.col("rate")))
            .toDF("value", "reached")
        )
        step = F.log("goal") - F.log(
            F.greatest("reached", F.lit(float(np.finfo(float).tiny)))
        )
        updated_df = (
            factors[key]
            .join(marginals_df, "value")
            .withColumns({"log": F.col("log") + step, "step": F.abs(step)})
        )
        factors[key] = stage(updated_df.drop("reached"))
        return factors[key].agg(F.max("step")).first()[0]

    _sweep_until_converged(update_factors, len(keys))
    return compute_rates().select(*keys, "rate")


def _compute_capped_targets(targets: DataFrame, total: float) -> DataFrame:
    """Return the `goal` of each `value` in `tempered_targets` output that has tokens, as in `_allocate_with_caps`."""
    targets = stage(targets.filter(F.col("weight") > 0))
    scale = 0.0
    prev_num_capped = -1
    while True:
        is_capped = scale * F.col("weight") >= F.col("n_tokens")
        sums = F.sum(F.when(is_capped, F.col("n_tokens"))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        num_capped, capped_tokens, uncapped_weight = targets.agg(
            F.count_if(is_capped), *map(or_zero, sums)
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return targets.select(
                "value", F.least(scale * F.col("weight"), "n_tokens").alias("goal")
            )
        scale = (total - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped
