"""Readers for input tables, each stored as a ``<name>.parquet`` file or folder under the data directory."""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelscope.errors import InputError
from channelscope.session import run_concurrently
from channelscope.sources import filesystem
from channelscope.sources.schemas import TABLE_SCHEMAS

# For each declared type, the source types that are cast to it instead of being rejected.
_ALLOWED_CASTS = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "string": {"int", "bigint", "double", "date"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate that the declared columns exist and cast them to their declared types. Extra columns are kept."""
    actual_types = dict(df.dtypes)
    missing_columns = [column for column in schema.names if column not in actual_types]
    if missing_columns:
        raise InputError(f"{name} lacks the columns {', '.join(missing_columns)}")
    casts = {}
    for column in schema:
        actual_type = actual_types[column.name]
        expected_type = column.dataType.simpleString()
        if actual_type in _ALLOWED_CASTS.get(expected_type, ()):
            casts[column.name] = F.col(column.name).cast(column.dataType)
        elif actual_type != expected_type:
            raise InputError(
                f"{name}.{column.name} is {actual_type}, not {expected_type}"
            )
    return df.withColumns(casts) if casts else df


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return filesystem.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    try:
        df = spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        raise InputError(
            f"cannot read {name} from {data_dir}: {error.getCondition()}"
        ) from error
    return conform_to_schema(df, TABLE_SCHEMAS[name], name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files concurrently."""
    return run_concurrently(
        spark, *(functools.partial(read_table, spark, data_dir, name) for name in names)
    )


def received_before(cutoff: dt.datetime) -> Column:
    """Return a predicate for rows received before the cutoff. Both timestamps are timezone-naive."""
    return F.expr(f"received_at < TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'")


@dataclass(frozen=True)
class RawInputs:
    """The five source tables of the weekly panel."""

    retail_sales: DataFrame
    cities: DataFrame
    consumer_behavior: DataFrame
    competitor_signals: DataFrame
    market_factors: DataFrame

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawInputs:
        return cls(*read_tables(spark, data_dir, *cls.names()))

    @property
    def spark(self) -> SparkSession:
        return self.retail_sales.sparkSession

    def as_of(self, cutoff: dt.datetime) -> RawInputs:
        """Return a snapshot of the inputs as of the cutoff. ``cities`` has no ``received_at`` and is not filtered."""
        before_cutoff = received_before(cutoff)
        return RawInputs(
            self.retail_sales.filter(before_cutoff),
            self.cities,
            self.consumer_behavior.filter(before_cutoff),
            self.competitor_signals.filter(before_cutoff),
            self.market_factors.filter(before_cutoff),
        )
