"""Read a directory of Parquet inputs: ``bronze_<entity>.parquet`` and ``landing_files.parquet``.

Each input may be a file or a directory. Schemas are explicit, so opening one triggers no Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showledger.model import ENTITIES, PAYMENTS, Entity
from showledger.operators.cleaning import clean
from showledger.sources.landing import LANDING_SCHEMA, CsvFiles, from_landing_table

_LANDING_TABLE = "landing_files"


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def bronze(self, entity: Entity) -> DataFrame:
        return self._read(f"bronze_{entity.name}", entity.schema)

    def bronze_layer(self, *entities: Entity) -> dict[Entity, DataFrame]:
        """Return the bronze tables for the given entities, defaulting to all entities."""
        return {entity: self.bronze(entity) for entity in entities or ENTITIES}

    def silver_layer(self, *entities: Entity) -> dict[Entity, DataFrame]:
        """Return the cleaned tables unmaterialized, so cleaning runs in the caller's query plan."""
        return {e: clean(e, df) for e, df in self.bronze_layer(*entities).items()}

    def silver(self, *entities: Entity) -> list[DataFrame]:
        """Return the cleaned tables in the requested order."""
        return list(self.silver_layer(*entities).values())

    def gateway_payments(self) -> DataFrame:
        """Read the payment gateway ledger, which has the same schema as bronze payments."""
        return self._read("gateway_payments", PAYMENTS.schema)

    def csv_files(self) -> CsvFiles:
        return from_landing_table(self._read(_LANDING_TABLE, LANDING_SCHEMA))

    def bronze_stream(self, entity: Entity, files_per_batch: int = 1000) -> DataFrame:
        return self._stream(f"bronze_{entity.name}", entity.schema, files_per_batch)

    def landing_stream(self, files_per_batch: int = 1000) -> DataFrame:
        return self._stream(_LANDING_TABLE, LANDING_SCHEMA, files_per_batch)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _stream(self, name: str, schema: StructType, files_per_batch: int) -> DataFrame:
        # A literal streaming path must be a directory, so use a glob to also match a single file.
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(f"{self.folder}/{{{name}.parquet}}")
        )
