"""A file-based table store with atomic multi-table commits.

Spark writes every change to a new subfolder. A small JSON manifest, written last, lists the
subfolders that make up each table. Readers use the latest manifest, so a job that fails partway
has no visible effect and can safely be rerun. Files are never overwritten or deleted.

    <root>/_manifests/00000002.json
    <root>/fact_rides/write=<id>/ride_month=202403/part-....parquet

Upserts and deletes are merge-on-read, so their cost scales with the size of the change. They are
written to separate folders, which readers merge with the base data until `compact` applies them.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kerbside.functions.columns import quoted
from kerbside.functions.text import MISSING_MARKER
from kerbside.planning import estimate_size_bytes, is_broadcastable
from kerbside.schemas import Schema, to_ddl
from kerbside.sources import files
from kerbside.sources.scratch import materialize

# Options for reading and writing cleaned CSV. Any text round-trips, including line breaks.
# Multiline files are not splittable, so the writer caps the records per file instead.
CSV_OPTIONS: Mapping[str, Any] = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": MISSING_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "maxRecordsPerFile": 1_000_000,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}

# Routine compaction rewrites a table only once its changes reach this fraction of its base size.
COMPACTION_RATIO = 0.1

# Change metadata: the change folder's sequence number, and a flag that is false for tombstones.
_CHANGE_COLUMNS = {"_change": "int", "_live": "boolean"}
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


class Partitioning(NamedTuple):
    """An integer partition column and the SQL expression that derives it."""

    column: str
    expression: str


class _Table(NamedTuple):
    columns: Schema
    file_format: str
    partitioning: Partitioning | None
    folders: list[str]
    key: Sequence[str] = ()
    changes: Sequence[str] = ()
    has_deletes: bool = False


class TableStore:
    """A snapshot of the tables under `root` at a given version, by default the latest.

    Writes are visible only through this instance until `commit`. Multiple threads may write to
    different tables. Use a single writer job per root: a concurrent writer fails on commit.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._newest_version() if version is None else version
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _Table] = {}
        self._followers: set[Callable[[TableStore], None]] = set()
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self.notes = manifest["notes"]
            for name, entry in manifest["tables"].items():
                partitioning = entry["partitioning"] and Partitioning(
                    *entry["partitioning"]
                )
                self._tables[name] = _Table(**{**entry, "partitioning": partitioning})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def columns(self, name: str) -> Schema:
        """Return a table's schema."""
        return self._table(name).columns

    def locations(self, name: str) -> list[str]:
        """Return a table's data folders. Run `compact` before reading them with external tools."""
        table = self._table(name)
        return [
            f"{self.root}/{name}/{folder}"
            for folder in (*table.folders, *table.changes)
        ]

    def partitioning(self, name: str) -> Partitioning | None:
        """Return a table's partitioning, or None if it is unpartitioned."""
        return self._table(name).partitioning

    def read(self, name: str, with_partition: bool = False) -> DataFrame:
        """Read a table. `with_partition` includes the partition column, for partition pruning."""
        table = self._table(name)
        base_df = self._scan(name, table.folders, with_partition)
        if not table.changes:
            return base_df
        sql = _build_merge_on_read_sql(
            table.key, base_df.columns, "{stored}", "{changes}"
        )
        return self.spark.sql(
            sql, stored=base_df, changes=self._scan_changes(name, table.changes)
        )

    def register(self, name: str, database: str) -> str:
        """Register this version of a Parquet table in the catalog and return its SQL relation."""
        table = self._table(name)
        template_df = self._scan(name, [], with_partition=True)
        base_table = self._register(name, database, template_df, table.folders)
        if not table.changes:
            return base_table
        changes_df = self._scan_changes(name, table.changes)
        changes_table = self._register(name, database, changes_df, table.changes)
        return f"({_build_merge_on_read_sql(table.key, template_df.columns, base_table, changes_table)})"

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Create or overwrite a table and return the stored rows."""
        self._write(
            name,
            _Table({}, file_format, partitioning, []),
            _rebalance_for_write(df, partitioning),
        )
        return self.read(name)

    def declare(
        self, name: str, like: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Create an empty table with the schema of `like`, unless the table exists."""
        self._tables.setdefault(
            name, _Table(dict(like.dtypes), "parquet", partitioning, [])
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Columns missing from either side are filled with nulls."""
        table = self._table(name)
        if table.has_deletes:
            # An uncompacted tombstone would hide an appended row with the same key.
            self.upsert(name, df, table.key)
        else:
            self._rewrite(name, [], df)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], keep: str | None = None
    ) -> None:
        """Replace the stored rows that match `df` on `key`, and insert the unmatched rows of `df`.

        Keys must be unique and non-null. Rows that fail the SQL predicate `keep` act as deletes.
        """
        table = self._table(name)
        if table.changes and list(key) != list(table.key):
            raise ValueError(
                f"{name} has changes by {table.key}; compact it before using {key}"
            )
        df = self._scan(name, []).unionByName(df, allowMissingColumns=True)
        has_deletes = table.has_deletes or keep is not None
        table = table._replace(
            columns=dict(df.dtypes), key=list(key), has_deletes=has_deletes
        )
        if table.partitioning:
            df = df.withColumn(
                table.partitioning.column, expr(table.partitioning.expression)
            )
        self._write_changes(name, table, df.withColumn("_live", expr(keep or "true")))

    def delete(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Delete the stored rows that match `df` on `key`. Skip the write if none match."""
        matched_keys = materialize(
            self.read(name).select(*key).join(df, list(key), "left_semi")
        )
        if not matched_keys.isEmpty():
            self.upsert(name, matched_keys, key, keep="false")

    def compact(self, name: str, newest: int | None = None) -> None:
        """Apply a table's changes to the affected partitions, and merge each partition's folders.

        With `newest`, merge only that many of a partition's latest folders, and skip partitions
        with fewer. Changes below `COMPACTION_RATIO` are then treated as one more partition.
        """
        if self._table(name).changes:
            self._compact_changes(name, newest)
        folders_by_partition: dict[str, list[str]] = {}
        for folder in self._table(name).folders:
            folders_by_partition.setdefault(folder.partition("/")[2], []).append(folder)
        folders_to_merge = []
        for folders in folders_by_partition.values():
            if len(folders) >= (newest or 2):
                folders_to_merge += folders[-newest:] if newest else folders
        if folders_to_merge:
            self._rewrite(name, folders_to_merge, self._scan(name, folders_to_merge))

    def unused_folders(self) -> list[str]:
        """List folders this version doesn't reference, for a retention job to delete when safe."""
        unused = []
        for name, table in self._tables.items():
            used = {
                folder.partition("/")[0] for folder in (*table.folders, *table.changes)
            }
            entries = files.list_names(self.spark, f"{self.root}/{name}")
            write_folders = [entry for entry in entries if entry.startswith("write=")]
            unused += [
                f"{self.root}/{name}/{folder}"
                for folder in write_folders
                if folder not in used
            ]
        return sorted(unused)

    def after_commit(self, callback: Callable[[TableStore], None]) -> None:
        """Register `callback` to be called with this store after each commit."""
        self._followers.add(callback)

    def commit(self, **notes: Any) -> TableStore:
        """Publish all writes atomically. `notes` are stored with this and all later versions."""
        self.notes = {**self.notes, **notes}
        tables = {name: self._tables[name]._asdict() for name in self.names()}
        manifest = json.dumps({"notes": self.notes, "tables": tables}, indent=1)
        files.create_text(self.spark, self._manifest_path(self.version + 1), manifest)
        self.version += 1
        for callback in self._followers:
            callback(self)
        return self

    def _table(self, name: str) -> _Table:
        if name not in self._tables:
            raise MissingTableError(
                f"{self.root} has no table {name} in version {self.version}"
            )
        return self._tables[name]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:08d}.json"

    def _newest_version(self) -> int:
        latest_manifest = files.find_last_name(
            self.spark, f"{self.root}/_manifests/*.json"
        )
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def _scan(
        self, name: str, folders: Sequence[str], with_partition: bool = False
    ) -> DataFrame:
        table = self._table(name)
        schema = dict(table.columns)
        options = dict(_FORMAT_OPTIONS[table.file_format])
        hidden_columns = []
        if table.partitioning:
            schema[table.partitioning.column] = "int"
            options["basePath"] = f"{self.root}/{name}"
            hidden_columns = (
                ["write"] if with_partition else ["write", table.partitioning.column]
            )
        if folders:
            paths = [f"{self.root}/{name}/{folder}" for folder in folders]
            df = self.spark.read.load(
                paths, table.file_format, to_ddl(schema), **options
            )
        else:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) {quoted(c)}" for c, dtype in schema.items()
            )
            df = self.spark.sql(f"SELECT {null_columns} WHERE false")
        return df.drop(*hidden_columns) if hidden_columns else df

    def _scan_changes(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = {
            **dict(self._scan(name, [], with_partition=True).dtypes),
            **_CHANGE_COLUMNS,
        }
        paths = [f"{self.root}/{name}/{folder}" for folder in folders]
        return self.spark.read.load(paths, "parquet", to_ddl(schema))

    def _write_changes(self, name: str, table: _Table, df: DataFrame) -> None:
        """Write `df` to a new change folder of `table`, and stage the result as `name`."""
        folder = _generate_folder_name()
        changes_df = df.withColumn("_change", lit(len(table.changes)))
        changes_df.write.options(**files.WRITE_OPTIONS).parquet(
            f"{self.root}/{name}/{folder}"
        )
        self._tables[name] = table._replace(changes=[*table.changes, folder])

    def _compact_changes(self, name: str, newest: int | None) -> None:
        table = self._table(name)
        base_df = self._scan(name, table.folders)
        changes_df = self._scan_changes(name, table.changes)
        latest_sql = _build_latest_changes_sql(table.key, "{changes}")
        if not newest or estimate_size_bytes(
            changes_df
        ) >= COMPACTION_RATIO * estimate_size_bytes(base_df):
            changed_keys = changes_df.select(*table.key)
            affected_folders = self._folders_holding(
                name, base_df.join(changed_keys, changed_keys.columns, "left_semi")
            )
            latest_df = self.spark.sql(latest_sql, changes=changes_df).filter("_live")
            self._rewrite(
                name,
                affected_folders,
                latest_df.select(*map(quoted, table.columns)),
                changed_keys,
            )
            self._tables[name] = self._table(name)._replace(
                changes=(), has_deletes=False
            )
        elif len(table.changes) >= newest:
            latest_df = self.spark.sql(
                latest_sql, changes=self._scan_changes(name, table.changes[-newest:])
            )
            self._write_changes(
                name, table._replace(changes=table.changes[:-newest]), latest_df
            )

    def _register(
        self, name: str, database: str, like: DataFrame, folders: Sequence[str]
    ) -> str:
        """Create an external table over `folders` and return its name, unique to those folders."""
        digest = hashlib.sha256(
            repr((self.root, like.dtypes, folders)).encode()
        ).hexdigest()[:12]
        catalog_name = f"{database}.{name}_{digest}"
        partition_by = re.findall(r"(\w+)=", folders[0]) if folders else ["write"]
        schema_ddl = to_ddl({**dict(like.dtypes), "write": "string"})
        location = files.qualify_path(self.spark, f"{self.root}/{name}").replace(
            "'", r"\'"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {catalog_name} ({schema_ddl}) USING parquet
                PARTITIONED BY ({", ".join(partition_by)}) LOCATION '{location}'"""
        )
        # Only registered partitions are read, which excludes other versions' folders.
        specs = [
            re.sub(r"=([^/]+)", r"='\1'", folder).replace("/", ", ")
            for folder in folders
        ]
        if specs:
            partitions = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(f"ALTER TABLE {catalog_name} ADD IF NOT EXISTS {partitions}")
        return catalog_name

    def _folders_holding(self, name: str, df: DataFrame) -> list[str]:
        """Return the folders of the table partitions that contain the rows in `df`."""
        table = self._table(name)
        suffix_sql = "''"
        if table.partitioning:
            column, expression = table.partitioning
            suffix_sql = (
                f"'/{column}=' || coalesce(string({expression}), '{_NULL_PARTITION}')"
            )
        suffixes = tuple(
            row[0] for row in df.selectExpr(suffix_sql).distinct().collect()
        )
        return [folder for folder in table.folders if folder.endswith(suffixes)]

    def _write(self, name: str, table: _Table, df: DataFrame) -> None:
        """Write a pre-partitioned `df` to a new folder of `table`; stage the result as `name`."""
        folder = _generate_folder_name()
        path = f"{self.root}/{name}/{folder}"
        partition_by = [table.partitioning.column] if table.partitioning else []
        options = {**files.WRITE_OPTIONS, **_FORMAT_OPTIONS[table.file_format]}
        df.write.save(path, table.file_format, partitionBy=partition_by, **options)

        new_folders = [folder]
        if table.partitioning:
            entries = files.list_names(self.spark, path)
            new_folders = [f"{folder}/{entry}" for entry in entries if "=" in entry]
        self._tables[name] = table._replace(
            columns=dict(df.drop(*partition_by).dtypes),
            folders=[*table.folders, *new_folders],
        )

    def _rewrite(
        self,
        name: str,
        folders: Sequence[str],
        df: DataFrame,
        delete_keys: DataFrame | None = None,
    ) -> None:
        """Replace the given folders of a table with a new folder containing `df`.

        If `delete_keys` is given, rows in those folders that don't match it are also retained.
        """
        table = self._table(name)
        output_df = self._scan(name, [], with_partition=True)
        if delete_keys is not None:
            base_df = self._scan(name, folders, with_partition=True)
            output_df = base_df.join(
                delete_keys, delete_keys.columns, "left_anti"
            ).select(*base_df.columns)
            # A broadcast join preserves the file layout, so rebalance only after a shuffle join.
            if not is_broadcastable(delete_keys):
                output_df = _rebalance_for_write(output_df, table.partitioning)
        output_df = output_df.unionByName(
            _rebalance_for_write(df, table.partitioning), allowMissingColumns=True
        )
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in table.folders if folder not in replaced_folders
        ]
        self._write(name, table._replace(folders=retained_folders), output_df)


def _generate_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex[:16]}"


def _build_latest_changes_sql(key: Sequence[str], changes_table: str) -> str:
    """Build SQL that selects the latest change for each key."""
    return f"""SELECT _row.* FROM (
        SELECT max_by(struct(*), _change) AS _row FROM {changes_table}
        GROUP BY {", ".join(map(quoted, key))})"""


def _build_merge_on_read_sql(
    key: Sequence[str], columns: Sequence[str], base_table: str, changes_table: str
) -> str:
    """Build SQL that applies the latest upserts and deletes to the base rows."""
    select_list = ", ".join(map(quoted, columns))
    return f"""
        SELECT {select_list} FROM {base_table} ANTI JOIN {changes_table} USING ({", ".join(map(quoted, key))})
        UNION ALL SELECT {select_list} FROM ({_build_latest_changes_sql(key, changes_table)}) WHERE _live"""


def _rebalance_for_write(df: DataFrame, partitioning: Partitioning | None) -> DataFrame:
    """Add the partition column and rebalance on it, avoiding small files and skewed writes."""
    if not partitioning:
        return df
    column, expression = partitioning
    return df.withColumn(column, expr(expression)).hint("rebalance", column)
