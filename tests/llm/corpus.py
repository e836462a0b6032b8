"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!!",
    "word",
    "two words",
    "Ünï çödé 🙂 ΑΣ İ x y",
    "\0\0\0",
    "a" * 70_000,
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """
    _on bag block copy count cut digest fingerprint group identity ids kept key label length n_tokens node own partition
    position profile root score signatures size spans start statistics topic variant
""".split()


def prose(
    seed: int,
    words: int = 60,
    syllables: str = "ba ne ri so tu ka le mi",
    common: str = "the of and to",
) -> str:
    rng = random.Random(seed)

    def random_word() -> str:
        return (
            rng.choice(common.split())
            if rng.random() < 0.3
            else "".join(rng.choices(syllables.split(), k=3))
        )

    return " ".join(random_word() for _ in range(words)) + "."


def apply_random_edits(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents_df(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from tuples of `make_document` arguments."""
    return create_small_dataframe(
        spark, [make_document(*row) for row in rows], DOCUMENTS_SCHEMA
    ).repartition(num_partitions)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add edge-case texts, null columns, a duplicate row, a duplicate id with a different text, and a null id."""
    edge_case_rows = [
        (9000 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (rows[1][0], prose(7001)),
        (None, prose(7002)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in _INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_by_repr(
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    )


def sort_by_repr(rows) -> list:
    return sorted(rows, key=repr)


def brute_force_component_ids(ids: list, has_edge) -> list:
    """Return the minimum id in the connected component of each index, checking all pairs of indices."""
    components = []
    for i in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(i, j) for j in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{i}.union(*adjacent)]
    min_ids = {
        i: min((ids[j] for j in component if ids[j] is not None), default=None)
        for component in components
        for i in component
    }
    return [min_ids[i] for i in range(len(ids))]
