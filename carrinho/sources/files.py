"""Generic file sources and sinks.

Reads and writes go straight through Spark's DataFrameReader/Writer so each
executor reads its own splits in place; nothing is staged on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrinho.sources.csv_records import read_csv_records

SAVE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def object_store_uri(path: str) -> str:
    """Map an ``s3://`` path to Hadoop's ``s3a://`` connector; other paths pass unchanged.

    Only the leading scheme is rewritten; an ``s3://`` inside the path stays.
    """
    if path.startswith("s3://"):
        return "s3a://" + path[len("s3://") :]
    return path


def scan_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a table from files of any Spark format with the caller's reader options."""
    reader = spark.read.format(file_format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(object_store_uri(path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{object_store_uri(folder.rstrip('/'))}/{name}.parquet")


def scan_csv_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read headered CSV with every column as text, bound by the header names of each file.

    Fields in double quotes may hold commas, doubled quotes and line breaks; a
    file is nevertheless read by many tasks. A column that a file lacks is null
    there. Options are those of Spark's CSV reader for single records.
    """
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"} | options
    records, headers = read_csv_records(spark, object_store_uri(path), opts["sep"], opts["quote"])
    if not headers:
        raise ValueError(f"{path}: no CSV header")
    parsed = records
    for layout, header in enumerate(headers):
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        fields = F.from_csv("record", schema.simpleString()[len("struct<") : -1].replace(":", " "), opts)
        parsed = parsed.withColumn(f"_{layout}", F.when(F.col("layout") == layout, fields))
    columns = {}
    for layout, header in enumerate(headers):
        for place, name in enumerate(header):
            columns.setdefault(name, {}).setdefault(layout, F.col(f"_{layout}.c{place}"))
    return parsed.select(*[F.coalesce(*found.values()).alias(name) for name, found in columns.items()])


#: Types that inference tries, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp_ntz", "boolean")

_AROUND = r"[\x00-\x20\x7F]*"  # what casts ignore around a value
#: What every text that casts to a type looks like. A cast that fails takes a hundred times as long as this look.
_LOOKS = {
    "bigint": rf"^{_AROUND}[+-]?0*[0-9]{{1,19}}{_AROUND}$",
    "double": rf"^{_AROUND}[+-]?(?:[0-9.]+(?:[eE][+-]?[0-9]+)?[fFdD]?|0[xX].*|(?i:nan|inf|infinity)){_AROUND}$",
    "boolean": rf"(?i)^{_AROUND}(?:t|true|y|yes|1|f|false|n|no|0){_AROUND}$",
}
_FIRST_ROWS = 1_000


def _fits(value: Column, kind: str) -> Column:
    """Whether a text that is not null is a value of type ``kind`` as it stands."""
    if kind == "int":
        number = F.when(value.rlike(_LOOKS["bigint"]), value.try_cast("bigint"))
        fitting = F.coalesce(number.between(-(2**31), 2**31 - 1), F.lit(False))
    else:
        fitting = (F.when(value.rlike(_LOOKS[kind]), value.try_cast(kind)) if kind in _LOOKS else value.try_cast(kind)).isNotNull()
    return (value == F.trim(value)) & fitting


def _types_that_fit(text: DataFrame, names: list[str]) -> dict[str, list[str]]:
    """The ``INFERRED_TYPES`` that all values of each column fit; columns without values are left out."""
    if not names:
        return {}
    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{name}`").alias("value")) for i, name in enumerate(names)])
    checks = [F.bool_and(_fits(F.col("value"), kind)).alias(kind) for kind in INFERRED_TYPES]
    found = text.select(F.inline(cells)).where("value is not null").groupBy("column").agg(*checks).collect()  # a row per column
    return {names[row["column"]]: [kind for kind in INFERRED_TYPES if row[kind]] for row in found}


def scan_csv_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Ingest headered, comma-separated files with inferred column types.

    A column gets the narrowest of ``INFERRED_TYPES`` that all its values fit
    as they stand, else text. Inference costs one extra pass over the data and
    reads zip prefixes such as ``01001`` as numbers; prefer
    :func:`scan_csv_with_schema` in production.
    """
    text = scan_csv_text(spark, path, **options)
    # Most text columns show in the first rows, and need no look at the others.
    first = _types_that_fit(text.limit(_FIRST_ROWS), text.columns)
    kinds = _types_that_fit(text, [name for name in text.columns if first.get(name, INFERRED_TYPES)])
    columns = {name: F.col(f"`{name}`") for name in text.columns}
    return text.select(*[(c.try_cast(kinds[name][0]) if kinds.get(name) else c).alias(name) for name, c in columns.items()])


def scan_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read headered CSV with a supplied schema, binding columns by header name.

    Every column is read as text (so nothing is inferred and leading zeros
    survive; see :func:`scan_csv_text`) and cast with strict ``try_cast``
    semantics. Fails if no file has one of the columns.
    """
    raw = scan_csv_text(spark, path, **options)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks required columns: {missing}")
    return raw.select(
        *[
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_csv_for_exchange(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV that :func:`scan_csv_with_schema` reads back losslessly.

    Fields holding a comma, quote or line break are quoted, inner quotes are
    doubled, NULL is an empty field, timestamps use 'yyyy-MM-dd HH:mm:ss' and
    doubles their shortest round-trip form.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(object_store_uri(path))
    )


def sink_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Write a table in the caller's format, save mode and options."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    writer = df.write.format(file_format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(object_store_uri(path))


def sink_parquet_tables(tables: Mapping[str, DataFrame], root: str, parallel: int = 8) -> dict[str, str]:
    """Write each named table to ``<root>/<name>`` as Snappy Parquet, replacing only that folder.

    Other folders under ``root`` are left alone. The writes are independent
    Spark jobs, submitted ``parallel`` at a time so that small tables do not
    leave executors idle while a large one finishes. Returns name -> path.
    """
    root = object_store_uri(root.rstrip("/"))
    paths = {name: f"{root}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").option("compression", "snappy").parquet(paths[name])

    run_concurrently(write, list(tables), parallel)
    return paths


def run_concurrently(fn, items: list, parallel: int = 8) -> list:
    """Run ``fn`` over ``items`` from a small thread pool; each call may submit Spark jobs."""
    if parallel <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        return list(pool.map(fn, items))
