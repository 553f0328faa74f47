"""Tables registered in the Spark catalog, so that they can be queried by name in SQL."""

import re

from pyspark.sql import SparkSession

from tapeline.sources.layouts import Layout
from tapeline.sources.tables import BATCH, Table


class CatalogTable(Table):
    """The external table ``database.table``, which shows the current rows under ``path`` after every write."""

    def __init__(self, spark: SparkSession, name: str, path: str, layout: Layout):
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"Expected a name like database.table, got {name!r}.")
        super().__init__(spark, path, layout)
        self.name, self._location = name, None

    def recreate(self) -> None:
        """Drop the table and recreate it empty. Calling ``create`` first verifies that the table is external."""
        self.spark.sql(f"DROP TABLE {self.create().name}")
        self.clear()

    def _announce(self) -> None:
        """Create the database and table if they don't exist, and set the table location to the current directory."""
        location = (
            self._files.absolute(self.folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        if location == self._location:
            # Only invalidate the cached file listing. REFRESH TABLE would relist all files after every batch.
            state = self.spark._jsparkSession.sessionState()
            state.catalog().refreshTable(
                state.sqlParser().parseTableIdentifier(self.name)
            )
        elif not self.spark.catalog.tableExists(self.name):
            # Use partition discovery, so that the catalog doesn't need a partition entry for every batch.
            session = self.spark.newSession()
            session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
            session.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.split('.')[0]}")
            session.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema}) USING parquet "
                f"PARTITIONED BY ({', '.join([BATCH, *self.layout.partition_by])}) LOCATION '{location}'"
            )
        elif self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is not an external table; the catalog would own and could delete its files."
            )
        else:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
        self._location = location


def open_table(
    spark: SparkSession, path: str, layout: Layout, name: str | None = None
) -> Table:
    """Return the table at ``path``, as a :class:`CatalogTable` if ``name`` is given."""
    return (
        CatalogTable(spark, name, path, layout) if name else Table(spark, path, layout)
    )
