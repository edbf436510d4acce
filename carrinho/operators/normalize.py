"""Split a wide table into keyed tables described by :class:`TableSpec`.

Each table is project -> drop NULL keys -> one row per key, planned as one
partially aggregated shuffle per table over a shared input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrinho.layout import TableSpec
from carrinho.operators.dedupe import conflicting_key_counts, pick_row_per_key


def missing_columns(df: DataFrame, specs: Sequence[TableSpec]) -> dict[str, list[str]]:
    """Per table, the source columns ``df`` lacks (empty when all are present)."""
    have = set(df.columns)
    out = {}
    for spec in specs:
        lack = [c for c in spec.source_columns if c not in have]
        if lack:
            out[spec.name] = lack
    return out


def require_columns(df: DataFrame, specs: Sequence[TableSpec]) -> None:
    """Fail before any work when a table needs a column the input lacks."""
    lack = missing_columns(df, specs)
    if lack:
        raise ValueError(f"input lacks columns needed by tables: {lack}")


def project_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns, renamed from their sources, in layout order."""
    return df.select(*[F.col(spec.source_of(c)).alias(c) for c in spec.columns])


def build_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per non-null key of ``spec``; see :func:`pick_row_per_key` for the survivor."""
    projected = project_table(df, spec)
    out = pick_row_per_key(projected, spec.key, spec.value_columns)
    return out.select(*spec.columns)


def normalize_tables(df: DataFrame, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """Build every table of ``specs`` from ``df`` (validated up front)."""
    require_columns(df, specs)
    return {spec.name: build_table(df, spec) for spec in specs}


def _per_table(tables: Mapping[str, DataFrame], figures: Callable[[DataFrame], list[Column]]) -> DataFrame:
    """``table_name`` and the given aggregates for each table, as one union."""
    parts = [df.agg(*figures(df)).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", *out.columns[:-1])


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table."""
    return _per_table(tables, lambda df: [F.count(F.lit(1)).alias("row_count")])


def table_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, checksum) for each table, to compare two runs or two systems.

    The checksum depends on every value of every row and not on their order:
    the first 15 hexadecimal digits of each row's MD5, combined by exclusive
    or. A row is its columns as text, joined by ``|``, with ``~`` for null and
    floating-point numbers in whole hundredths.
    """

    def figures(df: DataFrame) -> list[Column]:
        cells = [F.round(F.col(c) * 100).cast("bigint") if kind == "double" else F.col(c) for c, kind in df.dtypes]
        row = F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("~")) for c in cells])
        digest = F.conv(F.substring(F.md5(row), 1, 15), 16, 10).cast("bigint")
        return [F.count(F.lit(1)).alias("row_count"), F.hex(F.coalesce(F.bit_xor(digest), F.lit(0))).alias("checksum")]

    return _per_table(tables, figures)


def key_conflicts(df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Per table: distinct non-null keys and keys whose projected rows disagree."""
    parts = []
    for spec in specs:
        projected = project_table(df, spec)
        counts = conflicting_key_counts(projected, spec.key, spec.value_columns)
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), "keys", "conflicting_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
