"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
documents. `run` materializes each result in the shared scratch folder and reads it back for the next stage, so losing
an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.llm import language, mixing, packing, pii, simhash
from cardrisk.llm.queries import table
from cardrisk.llm.texts import limit_arrow_batch_size
from cardrisk.runtime import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is unknown or detected with low confidence."""
    return language.filter_by_language(limit_arrow_batch_size(docs)).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, using three-word shingles and a Hamming distance of up to 2."""
    return simhash.drop_near_duplicates(
        limit_arrow_batch_size(docs), shingle_words=3, radius=2
    ).select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every PII span with a placeholder tag."""
    return pii.redact(limit_arrow_batch_size(docs)).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing sources, languages and topics."""
    profiled_docs = mixing.with_token_count_and_topic(docs)
    return (
        mixing.tempered_mixture(profiled_docs)
        .sample(profiled_docs)
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its token ids, sequence position and training step."""
    return packing.pack(limit_arrow_batch_size(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir` and return the packed chunks."""
    docs = table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
