"""Named bronze, silver and gold tables stored as plain Parquet folders.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so every write goes to
a new folder and is committed by a small pointer file that lists the table's folders. A failed write
leaves the previous version readable, and a job can safely read the table it is overwriting.
Each table supports one writer at a time.

In the catalog, each version is an immutable external table, and the table name is a view over the
latest one. A single ``ALTER VIEW`` swaps the data, schema and partitions, so the name always resolves.
"""

import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import SALT_COLUMN
from tillhouse.runtime import PARQUET_CODEC, run_sql, new_scratch_path
from tillhouse.sources.files import FileSystem, escape_glob

LAYERS = ("bronze", "silver", "gold")
PARTITION_COLUMN = "table_part"
# Partitions with this label prefix hold pending changes, which the table's view merges on read.
CHANGES_PREFIX = "changes-"
# Versions retained in the catalog, so a query that has already resolved a table name survives later writes.
REGISTERED_VERSIONS = 8

_UNPARTITIONED = ""
_VIEW_COMMENT = "Published by tillhouse"


class TableNotFound(LookupError):
    """Raised when a table has no published version."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, partition folders and commit metadata (``notes``).

    ``view`` is the merge-on-read SQL over the relations ``stored`` and ``waiting``; see
    ``operators.merge``. ``buckets`` holds the ``key`` and ``count`` of a ``sources.bucketed`` table.
    ``totals`` holds the metrics observed during the write, as strings.
    """

    schema: dict
    folders: dict[str, str]
    notes: dict = field(default_factory=dict)
    view: str | None = None
    buckets: dict | None = None
    totals: dict[str, str | None] = field(default_factory=dict)

    @property
    def waiting(self) -> set[str]:
        return {label for label in self.folders if label.startswith(CHANGES_PREFIX)}

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.view:
            return self.stored(spark)
        base = self.only(*self.folders.keys() - self.waiting)
        pending = self.only(*self.waiting)
        return run_sql(
            self.view, stored=base.stored(spark), waiting=pending.stored(spark)
        )

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the data files directly, without applying the view."""
        folders = [escape_glob(folder) for _, folder in sorted(self.folders.items())]
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(*folders)

    def only(self, *partitions: str) -> "Version":
        """Return a copy restricted to the given partitions, ignoring any that do not exist."""
        return replace(
            self,
            folders={
                label: self.folders[label]
                for label in self.folders.keys() & set(partitions)
            },
        )

    def labelled(self, label: str) -> "Version":
        """Return a copy of an unpartitioned version with its folder as the single partition ``label``."""
        return replace(self, folders={label: self.folders[_UNPARTITIONED]})

    def without(self, column: str) -> "Version":
        """Return a copy with ``column`` dropped from the schema. The data files are unchanged."""
        fields = [
            schema_field
            for schema_field in self.schema["fields"]
            if schema_field["name"] != column
        ]
        return replace(self, schema=self.schema | {"fields": fields})


class Warehouse:
    """The tables under a storage root, exposed to SQL as ``{name}_{layer}.{table}``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "shop"):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.root
        self.name = validate_name(name)
        # Data folders written by this instance. It must never delete any others.
        self.written: set[str] = set()
        self._namespaces: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, with unique catalog names."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:8]}",
        )

    def create_layer(self, layer: str) -> str:
        """Create the layer's namespace if it is missing, and return its name."""
        return self._create_namespace(validate_name(layer), layer)

    def create_version_space(self) -> str:
        """Create the namespace for per-version external tables if it is missing, and return its name."""
        return self._create_namespace("versions", "_versions")

    def table(self, layer: str, name: str) -> "Table":
        return Table(self, validate_name(layer), validate_name(name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def tables(self) -> list["Table"]:
        """List all tables stored under the root."""
        candidates = (
            self.table(layer, name)
            for layer in LAYERS
            for name in self.files.folders_in(f"{self.root}/{layer}")
        )
        return [table for table in candidates if table.exists]

    def register_all(self) -> None:
        """Register all stored tables in a new session's catalog."""
        for table in self.tables():
            table.register()

    def _create_namespace(self, suffix: str, folder: str) -> str:
        namespace = f"{self.name}_{suffix}"
        if namespace not in self._namespaces:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {quote_sql_string(f'{self.root}/{folder}')}"
            )
            self._namespaces.add(namespace)
        return namespace


class Table:
    """A versioned table. All of its state is in storage, so any session can open it."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        self.warehouse = warehouse
        self.layer = layer
        self.name = name
        self.path = f"{warehouse.root}/{layer}/{name}"

    @property
    def exists(self) -> bool:
        return self._current() is not None

    @property
    def notes(self) -> dict:
        """Commit metadata from the last write, such as the file drops it applied."""
        version = self._current()
        return version.notes if version else {}

    @property
    def partitions(self) -> set[str]:
        version = self._current()
        return set(version.folders) if version else set()

    @property
    def version(self) -> Version:
        """The latest version. Raises ``TableNotFound`` if there is none."""
        version = self._current()
        if version is None:
            raise TableNotFound(
                f"{self.layer}.{self.name} is not stored under {self.warehouse.root}"
            )
        return version

    @property
    def sql_name(self) -> str:
        return f"{self.warehouse.name}_{self.layer}.{self.name}"

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.publish(Version(schema.toNullable().jsonValue(), {}))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes don't affect the result."""
        return (
            self.version if partitions is None else self.version.only(*partitions)
        ).read(self.warehouse.spark)

    def laid_out(self) -> DataFrame:
        """Read the stored rows, including partition and salt columns, via the catalog so Spark can use bucketing."""
        return self.warehouse.spark.table(
            self._register_version(self._newest_number(), self.version)
        )

    def replace(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        notes: dict | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> None:
        """Overwrite the data and schema. ``partition_expr`` must give each row a short, plain string label."""
        self.publish(self.stage(df, partition_expr, notes, totals))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the stored rows with ``transform``, which may change values but not keys, schema or totals.

        Partitioning, bucketing, the view and commit metadata are preserved.
        """
        version = self.version
        df = transform(self.laid_out())
        partition_expr = (
            F.col(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else None
        )
        self.publish(
            replace(
                version,
                folders=self.stage(df, partition_expr, buckets=version.buckets).folders,
            )
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        labels: Iterable[str],
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions in ``labels`` with ``df``, leaving other partitions' files untouched."""
        self.publish_over(self.stage(df, partition_expr, notes), set(labels))

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` as one partition. Reusing a label overwrites that partition, so retries are idempotent."""
        self.publish_partition(self.stage(df), label)

    def publish_partition(self, staged: Version, label: str) -> None:
        """Publish an unpartitioned staged version as one partition of the table."""
        self.publish_over(staged.labelled(label), {label})

    def drop_partitions(self, labels: Iterable[str], notes: dict | None = None) -> None:
        """Drop partitions as a metadata-only operation."""
        self.publish_over(
            replace(self._current(), folders={}, notes=notes or {}), set(labels)
        )

    def fold(self, labels: set[str], into: str) -> None:
        """Compact several partitions into one, preserving the table's rows and commit metadata."""
        self.publish_over(
            self.stage(self.read(labels), notes=self.notes).labelled(into),
            labels | {into},
        )

    def adopt(self, path: str) -> None:
        """Publish external Parquet files as the table's data, without copying them."""
        spark = self.warehouse.spark
        schema = spark.read.parquet(path).schema
        self.publish(
            Version(schema.jsonValue(), {_UNPARTITIONED: FileSystem(spark, path).root})
        )

    def stage(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        notes: dict | None = None,
        totals: Mapping[str, Column] | None = None,
        buckets: dict | None = None,
    ) -> Version:
        """Write ``df`` to a new folder. The data is not visible to readers until ``publish``.

        ``totals`` are aggregates collected as observed metrics during the write. Spark counts each write task
        once, even if it is retried.
        """
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        observation = Observation()
        self.warehouse.written.add(folder)
        output_df = (
            df
            if partition_expr is None
            else df.withColumn(PARTITION_COLUMN, partition_expr)
        )
        if buckets:
            output_df = output_df.repartition(
                buckets["count"], buckets["key"], SALT_COLUMN
            )
        if totals:
            metric_exprs = (
                total.cast("string").alias(name) for name, total in totals.items()
            )
            output_df = output_df.observe(observation, *metric_exprs)

        writer = output_df.write.format("parquet").options(
            path=folder, compression=PARQUET_CODEC
        )
        writer = (
            writer if partition_expr is None else writer.partitionBy(PARTITION_COLUMN)
        )
        if buckets:
            # Bucketed writes require saveAsTable. Dropping the external table leaves its files in place.
            name = f"{self.warehouse.create_version_space()}.staged_{uuid.uuid4().hex}"
            writer.bucketBy(buckets["count"], buckets["key"], SALT_COLUMN).sortBy(
                buckets["key"], SALT_COLUMN
            ).saveAsTable(name)
            self.warehouse.spark.sql(f"DROP TABLE {name}")
        else:
            writer.save()

        partition_dirs = (
            [] if partition_expr is None else self.warehouse.files.folders_in(folder)
        )
        folders = {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in partition_dirs
        }
        return Version(
            (df.drop(SALT_COLUMN) if buckets else df).schema.toNullable().jsonValue(),
            {_UNPARTITIONED: folder} if partition_expr is None else folders,
            notes or {},
            buckets=buckets,
            totals=dict(observation.get) if totals else {},
        )

    def publish(self, version: Version) -> None:
        """Atomically commit a staged version as the table's current version."""
        version_number = self._newest_number() + 1
        self.warehouse.files.write_line(
            self._pointer(version_number), json.dumps(asdict(version))
        )
        self.register(version_number)

    def publish_over(self, staged: Version, replaced_labels: set[str]) -> None:
        """Publish a staged version, retaining the existing partitions that are not in ``replaced_labels``."""
        version = self._current()
        retained_folders = {} if version is None else version.folders
        if _UNPARTITIONED in retained_folders:
            raise ValueError(f"{self.layer}.{self.name} is not partitioned")
        if unexpected_labels := staged.folders.keys() - replaced_labels:
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(unexpected_labels)}"
            )
        retained_folders = {
            label: folder
            for label, folder in retained_folders.items()
            if label not in replaced_labels
        }
        self.publish(
            replace(staged, folders=retained_folders | staged.folders, totals={})
        )

    def register(self, version_number: int | None = None) -> None:
        """Point the table's catalog view at the current version."""
        spark = self.warehouse.spark
        version_number = version_number or self._newest_number()
        self.warehouse.create_layer(self.layer)
        version = self._version(version_number)
        query = _build_view_sql(
            version, self._register_version(version_number, version)
        )
        if not spark.catalog.tableExists(self.sql_name):
            spark.sql(
                f"CREATE VIEW {self.sql_name} COMMENT {quote_sql_string(_VIEW_COMMENT)} AS {query}"
            )
        elif spark.catalog.getTable(self.sql_name).description == _VIEW_COMMENT:
            # CREATE OR REPLACE VIEW is not atomic: it drops the view before recreating it.
            spark.sql(f"ALTER VIEW {self.sql_name} AS {query}")
        else:
            raise ValueError(
                f"the catalog's {self.sql_name} does not belong to this warehouse"
            )
        if (expired_number := version_number - REGISTERED_VERSIONS) > 0:
            spark.sql(
                f"DROP TABLE IF EXISTS {self._version_name(expired_number, self._version(expired_number))}"
            )

    def purge(self) -> list[str]:
        """Delete unreferenced folders written by this warehouse instance, and return the remaining unreferenced ones."""
        unreferenced = self.unused_folders()
        for folder in self.warehouse.written.intersection(unreferenced):
            self.warehouse.files.remove_folder(folder)
        return [
            folder for folder in unreferenced if folder not in self.warehouse.written
        ]

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, which a retention job may delete between runs."""
        version = self._current()
        data_path = f"{self.path}/data"
        referenced_paths = version.folders.values() if version else ()
        data_folders = (
            f"{data_path}/{name}" for name in self.warehouse.files.folders_in(data_path)
        )
        return [
            folder
            for folder in data_folders
            if not any(path.startswith(folder) for path in referenced_paths)
        ]

    def _register_version(self, version_number: int, version: Version) -> str:
        """Create a version's external table and partitions if they are missing, and return the table name."""
        spark = self.warehouse.spark
        name = self._version_name(version_number, version)
        columns = StructType.fromJson(version.schema).toDDL()
        clauses = []
        if _UNPARTITIONED not in version.folders:
            clauses.append(f"PARTITIONED BY ({PARTITION_COLUMN} STRING)")
        if version.buckets:
            columns = f"{columns}, {SALT_COLUMN} INT"
            bucket_key = f"({version.buckets['key']}, {SALT_COLUMN})"
            clauses.append(
                f"CLUSTERED BY {bucket_key} SORTED BY {bucket_key} INTO {version.buckets['count']} BUCKETS"
            )
        clauses.append(
            f"LOCATION {quote_sql_string(version.folders.get(_UNPARTITIONED, self.path))}"
        )
        self.warehouse.create_version_space()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {' '.join(clauses)}"
        )

        partition_locations = (
            (quote_sql_string(label), quote_sql_string(folder))
            for label, folder in version.folders.items()
            if label
        )
        if partitions := [
            f"PARTITION ({PARTITION_COLUMN} = {label}) LOCATION {folder}"
            for label, folder in partition_locations
        ]:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return name

    def _version_name(self, version_number: int, version: Version) -> str:
        # The digest avoids collisions: warehouses under different roots can share a name and version numbers.
        digest = hashlib.sha256(
            json.dumps([self.path, version.schema, version.folders]).encode()
        ).hexdigest()
        return (
            f"{self.warehouse.name}_versions.{self.name}_{version_number}_{digest[:12]}"
        )

    def _current(self) -> Version | None:
        version_number = self._newest_number()
        return self._version(version_number) if version_number else None

    def _version(self, version_number: int) -> Version:
        return Version(
            **json.loads(self.warehouse.files.read_line(self._pointer(version_number)))
        )

    def _newest_number(self) -> int:
        """Find the latest version number. Pointers are numbered consecutively, so binary search avoids a listing."""

        def is_missing(version_number: int) -> bool:
            return not self.warehouse.files.exists(self._pointer(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _pointer(self, version_number: int) -> str:
        return f"{self.path}/pointers/{version_number:09d}.json"


def _build_view_sql(version: Version, source_table: str) -> str:
    if not version.view:
        return f"SELECT * {f'EXCEPT ({SALT_COLUMN})' if version.buckets else ''} FROM {source_table}"
    select_sql = f"SELECT * EXCEPT ({PARTITION_COLUMN}) FROM {source_table}"
    is_change = f"startswith({PARTITION_COLUMN}, {quote_sql_string(CHANGES_PREFIX)})"
    ctes = f"stored AS ({select_sql} WHERE NOT {is_change}), waiting AS ({select_sql} WHERE {is_change})"
    return f"WITH {ctes} SELECT * FROM ({version.view})"


def validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"not a plain name: {name!r}")
    return name


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
