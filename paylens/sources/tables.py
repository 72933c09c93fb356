"""Source tables: declared schemas, loading and the schema check.

Each table is read from ``<folder>/<name>.parquet`` and checked against its
declared schema before any query uses it, so a changed column type fails
loudly at load time instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from paylens.config import DEFAULT, Settings

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "ts": TimestampNTZType(),
    "money": DecimalType(18, 2),
    "price": DecimalType(12, 6),
}


def _schema(spec: str) -> StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "advances": _schema(
        "txn_id bigint, user_id bigint, company_id bigint, created_at ts, status string,"
        " amount money, destination string, loaded_at ts"
    ),
    "touches": _schema(
        "touch_id bigint, user_id string, channel string, journey_name string,"
        " activity_name string, sent_at ts, is_sent boolean, is_delivered boolean,"
        " is_opened boolean, is_clicked boolean, loaded_at ts"
    ),
    "app_users": _schema("user_id bigint, document string, opened_at ts"),
    "members": _schema(
        "member_id bigint, user_id bigint, company_id bigint, document string,"
        " resigned_on date, updated_at ts"
    ),
    "credit_limits": _schema("member_id bigint, is_enabled boolean, resigned_on date, updated_at ts"),
    "activity_daily": _schema("user_id bigint, metric_date date, is_mau_app boolean, is_mau_any boolean"),
    "deductions": _schema("document string, account_id bigint, payroll_month date, amount money"),
    "companies": _schema(
        "company_id bigint, account_id bigint, company_name string, sector string, state string,"
        " city string, updated_at ts"
    ),
    "accounts": _schema("account_id bigint, account_name string, updated_at ts"),
    "prices": _schema("channel string, unit_price price, basis string"),
    "row_count_log": _schema("table_name string, row_count bigint, checked_at ts"),
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: StructType, name: str) -> DataFrame:
    """Return ``df`` with the declared columns in declared order, or raise."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_scan(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one source table, check its schema and keep the wanted columns."""
    df = check_schema(spark.read.parquet(table_path(folder, name)), SCHEMAS[name], name)
    return df.select(*columns) if columns else df


class Tables:
    """The source tables of one folder, read lazily and checked once.

    ``Tables(spark, folder)`` reads Parquet files; ``Tables(spark, frames=...)``
    wraps DataFrames built elsewhere (tests, other pipelines), which are
    checked against the same schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: dict[str, DataFrame] | None = None,
        settings: Settings = DEFAULT,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._frames: dict[str, DataFrame] = {}
        self._memo: dict[str, object] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = check_schema(df, SCHEMAS[name], name) if name in SCHEMAS else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = table_scan(self.spark, self.folder, name)
        return self._frames[name]

    def use_first_times(self, first_times: DataFrame) -> "Tables":
        """Take each user's first paid advance from a maintained table instead of all history.

        ``first_times`` has ``user_id`` and ``first_at``, e.g. the store kept
        by ``paylens.sources.first_times``. Every report on these tables then
        reads it rather than aggregating every paid advance ever made.
        """
        self._memo["first_paid_time"] = first_times.select("user_id", "first_at")
        return self

    def memo(self, key: str, build):
        """Compute a derived object once per set of tables (e.g. a dimension)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """The tables of one folder for one job, with the files that are there now.

    Loaded schemas and checked dimensions are shared within the job; the
    next job opens the folder anew and so sees files landed since.
    """
    return Tables(spark, folder)


def empty_frame(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def ts_literal(value) -> F.Column:
    """A TIMESTAMP_NTZ literal (wall-clock, no zone) from a date or datetime."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")
