"""Published tables that support upserts and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.frames import literal_table
from tumbleturn.operators.grouping import repartition_by_size
from tumbleturn.operators.joins import semi_join
from tumbleturn.scratch import COMPACT_WRITE_OPTIONS
from tumbleturn.sources.releases import Draft, Release

# Maximum number of rows whose keys are broadcast.
FEW_ROWS = 100_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    Upserts write only the changed rows, and reads return the latest version of each key. Large
    tables are clustered by their first key column, so selective lookups on it read few files.
    """

    name: str
    key: tuple[str, ...]
    schema: str

    _write_options: ClassVar[dict[str, str]] = {}

    def read(self, release: Release, among: DataFrame | None = None) -> DataFrame:
        """Return the table's rows as of ``release``; the result is empty before the first upsert.

        ``among`` holds values for some or all key columns. The table is filtered to those values
        before row versions are deduplicated.
        """
        if self.name not in release:
            return literal_table(release.spark, [], self.schema)
        versions = release.read(self.name, near=among)
        if among is not None:
            versions = self._narrowed(versions, among.distinct())
        if len(release.folders(self.name)) > 1:
            versions = self._newest(self._gathered(versions))
        return self._rows(versions)

    def upsert(
        self, draft: Draft, updates: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Upsert ``updates`` (one row per key); rows matching ``delete_when`` are deleted."""
        versions = self.versions(draft, updates, delete_when)
        deleted = F.col("_deleted")
        draft.append(
            self.name,
            versions,
            self._newest,
            deleted,
            self.key[0],
            **self._write_options,
        )

    def versions(
        self, draft: Draft, updates: DataFrame, delete_when: Column | None = None
    ) -> DataFrame:
        """Cast ``updates`` to the table schema and add the release number and tombstone flag."""
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]
        deleted = F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        return updates.select(
            *columns, F.lit(draft.number).alias("_release"), deleted.alias("_deleted")
        )

    def _narrowed(self, versions: DataFrame, among: DataFrame) -> DataFrame:
        if len(among.columns) < len(self.key):
            return semi_join(versions, among, among.columns)
        # A full key has few versions and cannot be skewed, so this join's shuffle can be reused.
        return versions.join(among, list(self.key), "left_semi")

    def _newest(self, versions: DataFrame) -> DataFrame:
        return keep_first(versions, self.key, [F.desc("_release")])

    def _gathered(self, versions: DataFrame) -> DataFrame:
        return versions

    def _rows(self, versions: DataFrame) -> DataFrame:
        return versions.filter("NOT _deleted").select(
            StructType.fromDDL(self.schema).names
        )


@dataclass(frozen=True)
class GroupedTable(KeyedTable):
    """A large keyed table whose rows are aggregated in small groups.

    Rows are repartitioned by the key columns in ``together``, which must not be skewed. Version
    deduplication and aggregation then share a single shuffle.
    """

    together: tuple[str, ...]

    _write_options: ClassVar[dict[str, str]] = COMPACT_WRITE_OPTIONS

    def history(
        self, draft: Draft, updates: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return the pending, already materialised ``updates`` and all versions in their groups.

        ``group_cols`` must be key columns and include ``together``. For large updates, unaffected
        groups are dropped after the shuffle, since filtering first would require a second shuffle.
        """
        versions = self.versions(draft, updates)
        keys = updates.select(*group_cols)
        if self.name not in draft:
            return self._gathered(versions)
        existing = draft.read(self.name, near=keys)
        if updates.count() <= FEW_ROWS:
            existing = semi_join(existing, F.broadcast(keys.distinct()), group_cols)
        latest = F.max("_release").over(Window.partitionBy(*group_cols))
        all_versions = self._gathered(versions.unionByName(existing)).withColumn(
            "_latest", latest
        )
        return all_versions.filter(F.col("_latest") == draft.number).drop("_latest")

    def revised(
        self, draft: Draft, updates: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return the groups from :meth:`history` as they will be after upserting ``updates``."""
        return self._rows(self._newest(self.history(draft, updates, group_cols)))

    def _gathered(self, versions: DataFrame) -> DataFrame:
        return repartition_by_size(versions, *self.together)
