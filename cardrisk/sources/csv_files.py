"""Read directories of CSV files as numbered lines, splitting large files across tasks."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import stage
from cardrisk.schemas import CSV_LINES_SCHEMA, conform_to_schema
from cardrisk.sources import files
from cardrisk.sources.tables import read_table


def relative_file_path(spark: SparkSession, source: str) -> Column:
    """Return each file's path relative to `source`, or to the last directory before its first wildcard."""
    base_path = (
        "/".join(
            takewhile(
                lambda segment: segment == files.escape_glob(segment), source.split("/")
            )
        )
        or "."
    )
    fs, hadoop_path = files.resolve(spark, base_path)
    depth = fs.makeQualified(hadoop_path).depth() - fs.isFile(hadoop_path)
    encoded_path = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*+(?://[^/]*+)?(?:/[^/]*+){{{depth}}}/", ""
    )
    # Spark percent-encodes file paths. Escape plus signs so that URL decoding does not turn them into spaces.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def load_text_lines(
    reader: DataFrameReader | DataStreamReader, path: str, file_name: Column
) -> DataFrame:
    """Load text files as `file_name`, `line` and source `block` columns. A file's blocks sort in read order.

    Files with the same value for the `file_name` expression are treated as parts of one file, ordered by name.
    """
    return reader.text(path, lineSep="\n").select(
        file_name.alias("file_name"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        F.rtrim("value", F.lit("\r")).alias("line"),
    )


def in_reading_order(lines: DataFrame) -> DataFrame:
    """Add `seen`, an ID that is consecutive within each input split. Stage the result to keep the IDs stable."""
    return lines.withColumn("seen", F.monotonically_increasing_id())


def add_line_numbers(staged_df: DataFrame) -> DataFrame:
    """Return `file_name`, `line_no` and `line` for staged `in_reading_order` output. Sorts only one row per split."""
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = staged_df.groupBy("file_name", "block").agg(
        (last_line_no - F.max("seen")).alias("shift")
    )
    joined_df = join_lookup_table(staged_df, stage(offsets_df), ["file_name", "block"])
    return joined_df.select(
        "file_name", (F.col("seen") + F.col("shift")).alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read a CSV file or directory as numbered lines. A `.parquet` path must already contain numbered lines."""
    if source.rstrip("/").endswith(".parquet"):
        return conform_to_schema(
            read_table(spark, source, spread=True), CSV_LINES_SCHEMA, source
        )
    return add_line_numbers(
        stage(
            in_reading_order(
                load_text_lines(spark.read, source, relative_file_path(spark, source))
            )
        )
    )


def read_lines_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of CSV files arriving in `landing_dir`, with the columns of `load_text_lines`."""
    return load_text_lines(
        spark.readStream, landing_dir, relative_file_path(spark, landing_dir)
    )
