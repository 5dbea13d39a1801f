"""A keyed table stored by key with an index of its pages, so that any page is one short read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.selection import number_rows
from postflow.sinks.tables import VersionedTable


class PagedTable:
    """Rows in the order of a unique ``key``, ``per_page`` to a page; pages count from 1."""

    def __init__(self, spark: SparkSession, root: str, key: str, per_page: int = 10) -> None:
        self.key, self.per_page = key, per_page
        self._rows, self._index = VersionedTable(spark, f"{root}/rows"), VersionedTable(spark, f"{root}/pages")

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` by ranges of the key, and their index; the index.

        The index has ``page, first_index, last_index, rows``: each page's smallest and greatest
        key and its number of rows.  Only keys are numbered for it.
        """
        version = self._rows.current_version() or 0
        stored = self._rows.write(rows.repartitionByRange(self.key).sortWithinPartitions(self.key), after=version)
        page = F.floor(F.col("ordinal") / self.per_page) + 1
        numbered = number_rows(stored.select(self.key), [self.key], ordinal_col="ordinal").groupBy(page.alias("page"))
        pages = numbered.agg(F.min(self.key).alias("first_index"), F.max(self.key).alias("last_index"), F.count("*").alias("rows"))
        pages = pages.withColumn("version", F.lit(version + 1))  # of the rows, so that readers never mix two versions
        return self._index.write(pages.repartitionByRange("page").sortWithinPartitions("page")).drop("version")

    def page(self, number: int) -> DataFrame:
        """The rows of one page in key order; none past the end.

        The index is asked for one row, and the table for its range of keys.  Both are
        sorted, so that files and row groups outside are skipped.
        """
        found = self._index.read().where(F.col("page") == number).first()
        if not found:
            return self._rows.read().limit(0)
        rows = self._rows.read(version=found["version"])
        return rows.where(F.col(self.key).between(found["first_index"], found["last_index"])).orderBy(self.key)
