"""Queries that run the corpus operators with default settings on the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Large outputs such as texts and token ids are
returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import (
    grid_join,
    language,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
)
from cardrisk.llm.pii_candidates import BASE_KINDS
from cardrisk.llm.spotsigs import SpotSigs
from cardrisk.runtime import stage
from cardrisk.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return read_table(spark, f"{data_dir}/{name}.parquet", spread=True)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/labels.parquet").filter(~is_held_out())


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def spot_signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SpotSigs fingerprint and near-duplicate group at a Jaccard similarity threshold of 0.8."""
    return SpotSigs().near_duplicates(table(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 tokens. Return one row per chunk, with a CRC-32 of its token ids."""
    chunks_df = packing.pack(table(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "device",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.9."""
    return grid_join.find_near_duplicate_vectors(
        read_table(spark, f"{data_dir}/embeddings.parquet")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, plus counts and a digest of its base-kind spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.with_pii_spans(table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups_df = simhash.group_near_duplicates(table(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing sources, languages and topics. Each row gets `probability` and `kept`."""
    profile_df = stage(
        mixing.with_token_count_and_topic(table(spark, data_dir)).select(
            "doc_id", *mixing.TEMPERING_EXPONENTS, "n_tokens"
        )
    )
    rates_df = mixing.tempered_mixture(profile_df).with_rate(profile_df, "probability")
    return rates_df.withColumn(
        "kept", mixing.sample_copy_count(F.col("probability")) > 0
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, from a model trained without the holdout labels."""
    scored_df = quality.score_quality(
        table(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    return _select_predictions(scored_df, QUALITY_THRESHOLD)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every web page and document. Each row has either a `page_id` or a `doc_id`.

    The text model is trained on the documents. Additional signals are markup and URL for pages, and source for
    documents.
    """
    docs = table(spark, data_dir)
    pages = table(spark, data_dir, "pages")
    null_id = F.lit(None).cast("long")
    signals_df = language.extract_document_signals(
        docs, F.struct("doc_id", null_id.alias("page_id"))
    ).union(
        language.extract_page_signals(
            pages, F.struct(null_id.alias("doc_id"), "page_id")
        )
    )
    detected_df = language.detect_language(signals_df, language.TextModel.fit(docs))
    return detected_df.select(
        "key.*", *detected_df.drop("key").columns, language.is_accepted().alias("kept")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, most indicative terms and three nearest labelled examples."""
    scored_df = toxicity.score_toxicity(
        table(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    return _select_predictions(
        scored_df,
        TOXICITY_THRESHOLD,
        "terms",
        F.slice("neighbours.doc_id", 1, 3).alias("nearest_examples"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document. Return removal counts and a digest of the remainder."""
    return suffix_dedup.remove_duplicate_substrings(table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
