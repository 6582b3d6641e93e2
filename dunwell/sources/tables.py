"""Loading the input tables with their declared schemas.

Each table is one Parquet dataset named ``<root>/<name>.parquet`` (a file or a
folder of files). A table is read with its declared schema so that Spark never
infers types, and the stored schema is checked against the declaration first:
a missing column or a changed type fails loudly instead of giving wrong rows.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from dunwell.sources.schemas import SCHEMAS
from dunwell.sources.sinks import staged


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def _same_type(stored: DataType, declared: DataType) -> bool:
    if isinstance(declared, StructType) and isinstance(stored, StructType):
        have = {f.name: f.dataType for f in stored.fields}
        return all(f.name in have and _same_type(have[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, ArrayType) and isinstance(stored, ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    return stored == declared


def check_schema(name: str, stored: StructType, declared: StructType | None = None) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its declared type."""
    declared = declared or SCHEMAS[name]
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif not _same_type(got, f.dataType):
            problems.append(f"{f.name}: stored {got.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema after checking the stored one.

    The check reads only Parquet footers (schema inference), never data.
    """
    path = table_path(root, name)
    declared = SCHEMAS[name]
    if check:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazily loaded input tables of one data folder: ``t.account``, ``t["phone_call"]``.

    Each table is loaded and checked once per Tables object. A caller may also
    supply DataFrames directly (``Tables.of(spark, account=df, ...)``), which is
    how tests feed small hand-made inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames: dict[str, DataFrame] = {}
        self._shared: dict[str, DataFrame] | None = None
        self._lock = Lock()

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        t = cls(spark, None)
        t._frames.update(frames)
        return t

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = load_table(self.spark, self.root, name, self.check)
        return self._frames[name]

    def sharing(self) -> "Tables":
        """The same tables, for a run of several reports: each result they share is then written once and read back."""
        t = Tables(self.spark, self.root, self.check)
        t._frames.update(self._frames)
        t._shared = {}
        return t

    def shared(self, name: str, build) -> DataFrame:
        """The result of ``build()``, kept under ``name`` if these tables are ``sharing``; else just planned."""
        if self._shared is None:
            return build()
        with self._lock:
            wait = self._shared.setdefault(name, Lock())
        if isinstance(wait, DataFrame):
            return wait
        with wait:
            if self._shared[name] is wait:
                self._shared[name] = staged(build(), f"shared-{name}")
            return self._shared[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc
