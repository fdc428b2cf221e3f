"""Merge-on-read upserts on plain Parquet, for incrementally updated results.

An upsert writes only the changed rows to a new versioned directory, which is committed once Spark
writes its ``_SUCCESS`` marker. Nothing is overwritten, so upserts are atomic for readers and a
failed write leaves the table unchanged. A table is split into sections (top-level partitions, such
as dates). Sections with too many change layers are compacted into snapshots, a few at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring
from pyspark.sql.types import StructType

from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import create_literal_df, union_by_name
from tiffin.storage import list_dirs_containing, hadoop_path, list_partition_dirs

_NUMBER_DIGITS = 10
_COMPACTIONS_PER_UPSERT = 4
_DEFAULT_SECTION = "0"


@dataclass(frozen=True)
class TableSpec:
    """A keyed table's directory name, DDL schema, key columns and partition columns.

    ``section`` is a SQL expression over the key columns that must return a non-null date or
    number. It is required for tables that grow without bound.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    section: str = _DEFAULT_SECTION
    snapshot_every: int = 32


def date_section_expr(timestamp_col: str) -> str:
    """Return a section expression for the UTC date of a timestamp key column."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


class _Commit(NamedTuple):
    number: int
    kind: str
    attempt: str

    @classmethod
    def of_folder(cls, dir_name: str) -> "_Commit":
        version, kind, attempt = dir_name.removeprefix("commit=").split("-")
        return cls(int(version), kind, attempt)

    @property
    def folder(self) -> str:
        return f"commit={self.number:0{_NUMBER_DIGITS}}-{self.kind}-{self.attempt}"


class _Layer(NamedTuple):
    """The directory that holds one commit's data for one section."""

    commit: _Commit
    section: str

    @property
    def folder(self) -> str:
        return f"{self.commit.folder}/{self.section}"


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the superseded directories of the keyed table at ``path`` that its owner may delete.

    Layers replaced by a section's latest snapshot are excluded to protect in-flight reads.
    """
    section_histories = _list_generations(spark, path).values()
    return [
        f"{path}/{layer.folder}"
        for history in section_histories
        for layers in history[:-2]
        for layer in layers
    ]


def _list_generations(spark: SparkSession, path: str) -> dict[str, list[list[_Layer]]]:
    """Split each section's committed layers into generations at each snapshot. The last is live."""
    committed_dirs = set(list_dirs_containing(spark, path, "_SUCCESS"))
    generations = defaultdict(lambda: [[]])
    for commit_dir, section in list_partition_dirs(spark, path):
        if commit_dir in committed_dirs:
            layer = _Layer(_Commit.of_folder(commit_dir), section)
            if layer.commit.kind == "snapshot":
                generations[section].append([])
            generations[section][-1].append(layer)
    return generations


class KeyedTable:
    """The table defined by ``spec`` under ``root``. Supports many readers but only one writer."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.path = f"{root}/{spec.name}"
        self._spark = spark
        self._spec = spec
        self._schema = StructType.fromDDL(spec.columns)
        self._section = spec.section if spec.section in spec.keys else "section"
        self._own_commits: list[str] = []

    def upsert_count(self) -> int:
        """Return the number of committed upserts."""
        commits = list_dirs_containing(self._spark, self.path, "_SUCCESS")
        return _Commit.of_folder(commits[-1]).number + 1 if commits else 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.upsert_count() > 0

    def read(self) -> DataFrame:
        """Read the current rows. Return an empty DataFrame if the table does not exist."""
        return self._merged(
            [layer for layers in self._live_layers() for layer in layers]
        )

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> None:
        """Upsert ``df`` by key, and delete the keys in ``deleted`` that are not also in ``df``."""
        version = self.upsert_count()
        df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        changes = df.withColumn("deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self._spec.keys, lit(True).alias("deleted"))
            changes = union_by_name([changes, tombstones])
        replaces_sections = version == 0 or self._spec.keys == (self._section,)
        kind = "snapshot" if replaces_sections else "changes"
        self._write(self._sectioned(changes), version, kind)
        if version and (self._fold(version) or replaces_sections):
            self._free_own_superseded()

    def _fold(self, version: int) -> bool:
        """Compact the sections furthest over the layer limit. Return whether any were compacted."""
        candidates = [
            layers
            for layers in self._live_layers()
            if len(layers) > self._spec.snapshot_every
        ]
        to_compact = sorted(candidates, key=len)[-_COMPACTIONS_PER_UPSERT:]
        if to_compact:
            df = self._sectioned(
                self._merged([layer for layers in to_compact for layer in layers])
            )
            section_col = col(self._section).cast("string")
            df = df.withColumns({"deleted": lit(False), self._section: section_col})
            # Add a tombstone to each section so its directory is written even if no rows remain.
            tombstones = [
                (layers[0].section.partition("=")[2], True) for layers in to_compact
            ]
            snapshot = union_by_name(
                [
                    df,
                    create_literal_df(
                        self._spark, [self._section, "deleted"], tombstones
                    ),
                ]
            )
            self._write(snapshot, version, "snapshot")
        return bool(to_compact)

    def _sectioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._section, expr(self._spec.section))

    def _live_layers(self) -> list[list[_Layer]]:
        return [
            generations[-1]
            for generations in _list_generations(self._spark, self.path).values()
        ]

    def _merged(self, layers: Sequence[_Layer]) -> DataFrame:
        keys = self._spec.keys
        not_deleted = ~col("deleted")
        df = self._load([layer for layer in layers if layer.commit.kind == "snapshot"])
        if change_layers := [
            layer for layer in layers if layer.commit.kind == "changes"
        ]:
            changes = self._load(change_layers)
            latest_commits = changes.groupBy(*keys).agg(F.max("commit").alias("commit"))
            unchanged_df = lookup_join(
                df, latest_commits.select(*keys), keys, "left_anti"
            )
            df = union_by_name(
                [
                    unchanged_df,
                    lookup_join(
                        changes, latest_commits, [*keys, "commit"], "left_semi"
                    ),
                ]
            )
        return df.filter(not_deleted).select(*self._schema.names)

    def _load(self, layers: Sequence[_Layer]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._spec.columns}, deleted boolean, commit string"
        )
        if layers:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{layer.folder}" for layer in layers))
        return df.withColumn(
            "commit", substring("commit", 1, _NUMBER_DIGITS).cast("long")
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        commit_path = (
            f"{self.path}/{_Commit(version, kind, uuid.uuid4().hex[:12]).folder}"
        )
        if self._spec.section != _DEFAULT_SECTION:
            df = df.hint("rebalance", self._section)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(self._section, *self._spec.partition_by).parquet(commit_path)
        self._own_commits.append(commit_path)

    def _free_own_superseded(self) -> None:
        """Delete superseded layers and empty commit directories written by this instance."""
        for layer_path in list_superseded_folders(self._spark, self.path):
            if layer_path.rpartition("/")[0] in self._own_commits:
                self._delete(layer_path)
        nonempty_commits = {
            f"{self.path}/{commit_dir}"
            for commit_dir, _ in list_partition_dirs(self._spark, self.path)
        }
        for commit_path in set(self._own_commits[:-1]) - nonempty_commits:
            self._delete(commit_path)
            self._own_commits.remove(commit_path)

    def _delete(self, path: str) -> None:
        fs, fs_path = hadoop_path(self._spark, path)
        fs.delete(fs_path, True)
