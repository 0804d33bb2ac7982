"""Warehouse outputs of a load: the clean table, its views, its JSONL export and the manifest."""

import json
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shelfscope.plans.views import create_views, quote_table_name, get_view_definitions
from shelfscope.schemas import CLEAN_LISTING_SCHEMA, OFFER_KEY
from shelfscope.sources import folders, jsonl, manifest, snapshots
from shelfscope.sources.constants import create_literal_df

DEFAULT_TABLE_NAME = "notebooks"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Manages the outputs under a root folder, which holds all state needed to restart a job.

    Attributes:
        spark: the session in which the table and its views are registered.
        root: a folder accessible to all executors.
        table_name: the clean table's name in SQL.
        shared_catalog: whether to register the table and its views in a shared catalog, such as
            a metastore, instead of only in this session.
    """

    spark: SparkSession
    root: str
    table_name: str = DEFAULT_TABLE_NAME
    shared_catalog: bool = False

    def folder(self, output: str) -> str:
        """Return the folder path for one of the table's outputs."""
        return f"{self.root}/{self.table_name}/{output}"

    @property
    def manifest_folder(self) -> str:
        """Path of the manifest table, which records the names of loaded batches."""
        return self.folder("manifest")

    def has_table(self) -> bool:
        """Return whether any load has published the table."""
        return (
            snapshots.get_current_version(self.spark, self.folder("table")) is not None
        )

    def read_table(self) -> DataFrame:
        """Read the clean table. Raises ``FileNotFoundError`` before the first load."""
        return snapshots.read_snapshot(self.spark, self.folder("table"))

    def listings(self) -> DataFrame:
        """Return the clean table, or an empty DataFrame before the first load."""
        if self.has_table():
            return self.read_table()
        return create_literal_df(self.spark, CLEAN_LISTING_SCHEMA)

    def read_copy(self) -> DataFrame:
        """Return the table's JSONL export, or an empty DataFrame before the first export."""
        version_path = snapshots.get_current_version(self.spark, self.folder("jsonl"))
        if version_path is None:
            return create_literal_df(self.spark, CLEAN_LISTING_SCHEMA)
        return jsonl.read_jsonl(self.spark, version_path, CLEAN_LISTING_SCHEMA)

    def rows_per_batch(self) -> DataFrame:
        """Count ``manifest_entries``, ``table_rows`` and ``copy_rows`` per ``source_file``.

        Inconsistent counts indicate a load that stopped before writing all of its outputs.
        """
        outputs = {
            "manifest_entries": manifest.read_manifest(
                self.spark, self.manifest_folder
            ),
            "table_rows": self.listings(),
            "copy_rows": self.read_copy(),
        }
        tagged_dfs = [
            df.select("source_file", lit(name).alias("output"))
            for name, df in outputs.items()
        ]
        counts = [count_if(col("output") == name).alias(name) for name in outputs]
        return reduce(DataFrame.union, tagged_dfs).groupBy("source_file").agg(*counts)

    def replace_table(self, listings: DataFrame, keep_if_empty: bool = True) -> bool:
        """Replace the table and return whether it changed. By default, empty input leaves it as is.

        View definitions are written first so that the table never exists without them.
        """
        definitions = get_view_definitions(self.table_name)
        if definitions != self._stored_views():
            with snapshots.new_version(
                self.spark, self.folder("views")
            ) as version_path:
                folders.write_json_metadata(
                    self.spark, f"{version_path}/views.json", definitions
                )
        return snapshots.replace_table(listings, self.folder("table"), keep_if_empty)

    def _stored_views(self) -> dict[str, str] | None:
        version_path = snapshots.get_current_version(self.spark, self.folder("views"))
        return version_path and folders.read_json_metadata(
            self.spark, f"{version_path}/views.json"
        )

    def register(self) -> None:
        """Register the current snapshot, with its exact schema, and stored views in Spark SQL."""
        if self.shared_catalog:
            self._register_for_all_sessions()
        else:
            self.read_table().createOrReplaceTempView(quote_table_name(self.table_name))
        definitions = self._stored_views() or get_view_definitions(self.table_name)
        create_views(self.spark, self.table_name, definitions)

    def _register_for_all_sessions(self) -> None:
        """Point the catalog table at the current snapshot, recreating it if the schema differs."""
        spark = self.spark
        table = quote_table_name(self.table_name)
        df = self.read_table()
        spark.catalog.dropTempView(self.table_name)
        if spark.catalog.tableExists(table):
            metadata = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
            )
            table_root = folders.qualify_path(spark, self.folder("table"))
            if not metadata.get("location", "").startswith(f"{table_root}/"):
                raise ValueError(
                    f"The catalog's table {table} does not belong to {self.root}"
                )
            if spark.table(table).dtypes != df.dtypes:
                spark.sql(f"DROP TABLE {table}")
        version_path = folders.qualify_path(
            spark, snapshots.get_current_version(spark, self.folder("table"))
        )
        location = (
            "LOCATION '" + version_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
        )
        schema_ddl = df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {location}"
        )
        spark.sql(f"ALTER TABLE {table} SET {location}")

    def export_copy(self) -> None:
        """Replace the JSONL export with the table's rows, sorted by title."""
        tiebreakers = [column for column in OFFER_KEY if column != "name"]
        jsonl.export_by_name(self.read_table(), self.folder("jsonl"), tiebreakers)

    def publish(self, listings: DataFrame) -> bool:
        """Replace the table, its views and its JSONL export, unless ``listings`` is empty."""
        if not self.replace_table(listings):
            log.warning(
                "No listing survived cleaning, so %s stays as it is", self.table_name
            )
            return False
        self.register()
        self.export_copy()
        log.info("Replaced %s, its views and its JSONL copy", self.table_name)
        return True


def open_warehouse(
    spark: SparkSession, root: str, table_name: str | None = None
) -> Warehouse:
    """Register a stored table and its views in this session without writing any data.

    Raises:
        FileNotFoundError: if no load has published a table, or the named one, under ``root``.
        ValueError: if there are multiple tables and ``table_name`` is not given.
    """
    names = [table_name] if table_name else folders.list_names(spark, root)
    tables = [name for name in names if Warehouse(spark, root, name).has_table()]
    if not tables:
        raise FileNotFoundError(f"{root} holds no warehouse; run a load first")
    if len(tables) > 1:
        raise ValueError(f"Name one of the tables in {root}: {', '.join(tables)}")
    warehouse = Warehouse(spark, root, tables[0])
    warehouse.register()
    return warehouse
