"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions.quoting import identifier

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def quoted_col(name: str) -> Column:
    """Return the named column, quoted so that the name may contain special characters."""
    return F.col(identifier(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(quoted_col(name), F.lit(""))


def utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{NOT_SPACE}+")).cast("long")


def unit_hash(*values: Column, seed: int) -> Column:
    """Hash the values and seed to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def hash_bucket(value: Column, num_buckets: int | Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(num_buckets))


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null 16-byte key from id and content hashes, to distinguish rows even with null or duplicate ids."""
    hash_inputs = (
        part
        for name in content_cols
        for part in (quoted_col(name), quoted_col(name).isNull())
    )
    return F.struct(
        F.xxhash64(quoted_col(id_col)).alias("id"),
        F.xxhash64(*hash_inputs).alias("content"),
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array, sent to the JVM as a single string to avoid one call per element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def count_at_most(sorted_bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted bounds that are less than or equal to ``value``, using binary search."""
    bounds = long_array(sorted_bounds)
    steps = F.lit(
        [
            1 << power
            for power in reversed(range(max(len(sorted_bounds).bit_length(), 1)))
        ]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the DataFrame's existing columns."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]
