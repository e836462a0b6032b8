"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a dot product. Fitting then
reduces to a small linear system whose terms are aggregated per partition, so training uses every labelled document.
"""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.calibration import Isotonic, binary_labels
from cardrisk.llm.matrices import as_matrix, sum_batch_matrices
from cardrisk.llm.texts import COMMON_WORDS, sanitize_text
from cardrisk.runtime import stage

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "sentence_mark_share": _PUNCTUATION.encode(),
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "common_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_line_share",
    "finished_line_share",
)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.float64,
)
_COMMON_WORD_BYTES = frozenset(word.encode() for word in COMMON_WORDS)
_BATCH_ROWS = 2048
# Prevents a statistic that is nearly constant in the training set from making all other documents look like outliers.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters of the kernel ridge regression.

    Attributes:
        features: Number of random Fourier features used to approximate the kernel.
        bandwidth: Kernel bandwidth, in standard deviations of the statistics.
        ridge: L2 regularisation strength.
        seed: Seed for sampling the random features.
    """

    features: int = 384
    bandwidth: float = 4.0
    ridge: float = 0.5
    seed: int = 42


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics`, the `STATISTICS` values computed on the full text. Empty text yields zeros."""

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_statistics(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    return docs.select(
        "doc_id", statistics_udf(sanitize_text().cast("binary")).alias("statistics")
    )


def _compute_text_statistics(text: bytes) -> list[float]:
    word_counts = Counter(text.lower().split())
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes = max(len(text), 1)
    n_words = max(word_counts.total(), 1)
    n_lines = max(len(lines), 1)
    return [
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        *np.log([n_words, n_bytes / n_words, n_bytes / n_lines]),
        sum(word_counts.get(word, 0) for word in _COMMON_WORD_BYTES) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of standardised statistics. Their dot products approximate the Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, settings: KernelSettings
    ) -> "FourierFeatures":
        """Sample a feature map for statistics with the given means and standard deviations."""
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.normal(size=(len(mean), settings.features)) / (
            settings.bandwidth * stddev[:, None]
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, settings.features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        return np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))


def _in_parts(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, range(_BATCH_ROWS, len(values), _BATCH_ROWS))


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression with the positive class rate as its intercept, followed by isotonic calibration."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    calibration: Isotonic

    @classmethod
    def fit(
        cls, examples_df: DataFrame, settings: KernelSettings = KernelSettings()
    ) -> "QualityModel":
        """Fit on the `statistics` and `label` columns of all rows. The input is scanned three times.

        Calibration uses leave-one-out predictions, which ridge regression provides in closed form. If only one class
        is present, every score equals that label. With no examples, every score is 0.5.
        """
        stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
        base_rate, mean, stddev = examples_df.agg(
            F.avg("label"),
            F.array(*map(F.avg, stat_cols)),
            F.array(*map(F.stddev_pop, stat_cols)),
        ).first()
        base_rate, n_features = base_rate or 0.0, settings.features
        mean, stddev = np.nan_to_num(np.array([mean, stddev], np.float64))
        features = FourierFeatures.draw(mean, np.maximum(stddev, _MIN_STDDEV), settings)

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            feature_chunks = map(features.of, _in_parts(as_matrix(batch["statistics"])))
            target_chunks = _in_parts(batch["label"].to_numpy() - base_rate)
            return sum(
                z.T @ np.column_stack([z, y])
                for z, y in zip(feature_chunks, target_chunks)
            )

        sums = sum_batch_matrices(
            examples_df.select("statistics", "label"),
            compute_normal_equations,
            (n_features, n_features + 1),
        )
        inverse = np.linalg.inv(
            sums[:, :n_features] + settings.ridge * np.eye(n_features)
        )
        weights = inverse @ sums[:, n_features]

        @F.arrow_udf("double")
        def leave_one_out_udf(statistics: pa.Array, labels: pa.Array) -> pa.Array:
            feature_chunks = map(features.of, _in_parts(as_matrix(statistics)))
            fitted, leverage = np.hstack(
                [(z @ weights, np.vecdot(z @ inverse, z)) for z in feature_chunks]
            )
            return pa.array(
                base_rate
                + (fitted - leverage * (labels.to_numpy() - base_rate)) / (1 - leverage)
            )

        calibration = Isotonic.fit(
            examples_df.select(
                "label", leave_one_out_udf("statistics", "label").alias("raw")
            )
        )
        return cls(features, base_rate, weights, calibration)

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Return `doc_id`, the raw `ridge_score` and `score`, the calibrated probability of good quality."""
        features = self.features
        base_rate = self.base_rate
        weights = self.weights

        @F.arrow_udf("double")
        def ridge_score_udf(statistics: pa.Array) -> pa.Array:
            return pa.array(
                base_rate
                + np.hstack(
                    [
                        features.of(chunk) @ weights
                        for chunk in _in_parts(as_matrix(statistics))
                    ]
                )
            )

        raw_scores_df = statistics_df.select(
            "doc_id", ridge_score_udf("statistics").alias("ridge_score")
        )
        return raw_scores_df.withColumn(
            "score", self.calibration.probability(F.col("ridge_score"))
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    settings: KernelSettings = KernelSettings(),
) -> DataFrame:
    """Fit on the documents that have a label in `column`, then score all documents using only their text.

    Texts are read once. See `QualityModel.score` for the output and `binary_labels` for null and duplicate labels.
    """
    statistics_df = stage(document_statistics(docs))
    examples_df = stage(statistics_df.join(binary_labels(labels, column), "doc_id"))
    return QualityModel.fit(examples_df, settings).score(statistics_df)
