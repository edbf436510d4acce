"""Row-level cleaning: rename, parse, drop incomplete rows, keep valid statuses.

All steps are narrow (no shuffle) and run no actions; the audit counts of a
cleaning run come from one aggregate over the same scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrinho.functions.parse import is_missing, strict_double, strict_timestamp


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place (order kept); absent source columns are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse text columns with the strict 'yyyy-MM-dd HH:mm:ss' parser, in place.

    Columns already holding timestamps are converted to wall-clock
    ``timestamp_ntz`` without re-parsing.
    """
    types = dict(df.dtypes)
    out = {}
    for c in columns:
        if types[c] == "string":
            out[c] = strict_timestamp(c)
        elif types[c] in ("timestamp", "timestamp_ntz", "date"):
            out[c] = F.col(c).cast("timestamp_ntz")
        else:
            out[c] = strict_timestamp(F.col(c).cast("string"))
    return df.withColumns(out)


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse decimal text columns into doubles in place; bad text becomes NULL."""
    types = dict(df.dtypes)
    out = {}
    for c in columns:
        if types[c] == "string":
            out[c] = strict_double(c)
        else:
            out[c] = F.col(c).try_cast("double")
    return df.withColumns(out)


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when any listed column is NULL (or NaN for floating-point columns)."""
    types = dict(df.dtypes)
    conds = [is_missing(c) if types[c] in ("double", "float") else F.col(c).isNull() for c in columns]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL or NaN (empty text is kept)."""
    return df.dropna(how="any", subset=list(columns))


def status_is_valid(column: str, statuses: Sequence[str]) -> Column:
    """Exact, case-sensitive status check; NULL fails."""
    return F.coalesce(F.col(column).isin(list(statuses)), F.lit(False))


def filter_valid_status(df: DataFrame, column: str, statuses: Sequence[str]) -> DataFrame:
    """Keep rows whose status is exactly one of ``statuses``."""
    return df.where(F.col(column).isin(list(statuses)))


def audit_columns(parsed: DataFrame, required: Sequence[str], status_column: str, statuses: Sequence[str]) -> list[Column]:
    """Aggregates input_rows, missing_required_rows, invalid_status_rows, output_rows.

    A row failing both rules counts once, as missing, so the last three add
    up to the first. Usable in ``agg`` or in ``observe`` on a write.
    """
    missing = any_missing(parsed, required)
    valid = status_is_valid(status_column, statuses)
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(missing).alias("missing_required_rows"),
        F.count_if(~missing & ~valid).alias("invalid_status_rows"),
        F.count_if(~missing & valid).alias("output_rows"),
    ]


def audit_counts(parsed: DataFrame, required: Sequence[str], status_column: str, statuses: Sequence[str]) -> DataFrame:
    """One-row audit of a cleaning run over *parsed* (renamed and typed) rows.

    A single aggregate: one scan, partial counts per task, one tiny shuffle.
    """
    return parsed.agg(*audit_columns(parsed, required, status_column, statuses))
