"""Access the system's tables by their standard names within a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardrisk import schemas
from cardrisk.sources.csv_files import read_lines
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.tables import read_table

CSV_LINES_TABLE = "csv_lines"
PAYMENTS_TABLE = "transactions_raw"
BASELINE_TABLE = "features_baseline"
REQUESTS_TABLE = "api_requests"
DECISIONS_TABLE = "transactions_scored"
LABEL_REPORTS_TABLE = "decision_labels"


@dataclass(frozen=True)
class DataFolder:
    """Reads `<folder>/<name>.parquet` tables and validates their schemas. For `spread`, see `read_table`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType, spread: bool) -> DataFrame:
        return schemas.conform_to_schema(
            read_table(self.spark, self.path(name), spread=spread), schema, name
        )

    def lines(self) -> DataFrame:
        """Read the raw CSV input, one row per line."""
        return read_lines(self.spark, self.path(CSV_LINES_TABLE))

    def payments(self, spread: bool = False) -> DataFrame:
        """Read the payments table."""
        return self._read(PAYMENTS_TABLE, schemas.PAYMENTS_SCHEMA, spread)

    def baseline(self, spread: bool = False) -> DataFrame:
        """Read the baseline feature table used for model training and drift detection."""
        return self._read(BASELINE_TABLE, schemas.FEATURE_TABLE_SCHEMA, spread)

    def calls(self, spread: bool = True) -> DataFrame:
        """Read the API requests received by the scoring service."""
        return self._read(REQUESTS_TABLE, schemas.REQUESTS_SCHEMA, spread)

    def decisions(self) -> DataFrame:
        """Read the decision log."""
        return self._read(DECISIONS_TABLE, schemas.DECISIONS_SCHEMA, False)

    def reports(self) -> DataFrame:
        """Read the delayed fraud label reports for logged decisions."""
        return self._read(LABEL_REPORTS_TABLE, schemas.LABEL_REPORTS_SCHEMA, False)

    def models(self) -> ModelStore:
        """Return the model store in this directory."""
        return ModelStore(self.spark, self.folder)
