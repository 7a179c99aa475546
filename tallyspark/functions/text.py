"""Column helpers for names and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType


def qcol(name: str) -> Column:
    """A column reference that tolerates dots, spaces and backticks in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def name_key(name: str) -> str:
    """A column name reduced for matching across naming styles: ``postingDate`` and ``posting_date`` agree."""
    return name.replace("_", "").replace(" ", "").lower()


def fresh_name(base: str, taken: list[str] | set[str]) -> str:
    """A helper column name that does not collide with ``taken``."""
    taken = set(taken)
    name = base
    i = 0
    while name in taken:
        i += 1
        name = f"{base}_{i}"
    return name


def _holds_map(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(_holds_map(f.dataType) for f in dtype.fields)
    return isinstance(dtype, MapType) or (isinstance(dtype, ArrayType) and _holds_map(dtype.elementType))


def _sorted_maps(c: Column, dtype: DataType) -> Column:
    """The value with every map in it, at any depth, as a sorted list of entries, so that equal maps render equally."""
    if isinstance(dtype, MapType):
        entries = F.transform(
            F.map_entries(c),
            lambda e: F.struct(_sorted_maps(e["key"], dtype.keyType).alias("key"), _sorted_maps(e["value"], dtype.valueType).alias("value")),
        )
        return F.array_sort(entries)
    if not _holds_map(dtype):
        return c
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: _sorted_maps(x, dtype.elementType))
    return F.when(c.isNotNull(), F.struct(*[_sorted_maps(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))


def compare_text(c: Column, dtype: DataType) -> Column:
    """Render a value as comparison text.

    The value is cast to string and stripped of leading and trailing U+0020
    spaces only; case, tabs, no-break spaces and other Unicode stay. NULL stays
    NULL, so it differs from ''. Nested values render as JSON and binary as hex.
    """
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        text = F.to_json(_sorted_maps(c, dtype))
    elif isinstance(dtype, BinaryType):
        text = F.hex(c)
    elif isinstance(dtype, StringType):
        text = c
    else:
        text = c.cast("string")
    return F.trim(text)


def normalize_trim(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every chosen column becomes trimmed comparison text, in one projection."""
    columns = list(df.columns) if columns is None else columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select([compare_text(qcol(c), types[c]).alias(c) for c in columns])
