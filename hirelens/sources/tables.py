"""Readers for the stored tables, each with its declared schema.

Every feed is read by name from a folder of tables.  A missing feed counts as
no rows, so a merge over five boards works while the sixth has not landed.
Parquet is the stored format; headed CSV (the format the boards' scrapers
write) is read by header name and cast, so column order in the file does not
matter.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "rss": _schema(("seq", L), ("company", S), ("title", S), ("location", S), ("salary", S), ("link", S)),
    "json": _schema(
        ("seq", L), ("company", S), ("title", S), ("location", S),
        ("salary_min", D), ("salary_max", D), ("skills", S), ("link", S),
    ),
    "gov": _schema(
        ("seq", L), ("title", S), ("company", S), ("salary_min", D), ("salary_max", D),
        ("region", S), ("skills_req", S), ("link", S),
    ),
    "detail": _schema(
        ("seq", L), ("title", S), ("company", S), ("salary_min", D), ("salary_max", D),
        ("region", S), ("skills_req", S), ("link", S), ("salary_text", S),
    ),
    "card": _schema(
        ("seq", L), ("date", S), ("company", S), ("title", S), ("salary", S),
        ("skills", S), ("meta_info", S), ("link", S),
    ),
    "anchor": _schema(("seq", L), ("title", S), ("company", S), ("salary", S), ("region", S), ("link", S)),
}

# Feed names in source precedence order: the rank decides keep-first.
SOURCES = ("rss", "json", "gov", "detail", "card", "anchor")
SOURCE_RANK = {s: i for i, s in enumerate(SOURCES)}

BOARD_SCHEMA = _schema(
    ("source", S), ("title", S), ("company", S), ("location", S),
    ("salary_min", D), ("salary_max", D), ("salary_mid", D), ("salary_text", S),
    ("skills", S), ("specialty", S), ("published_at", S), ("url", S),
)

PAYLOAD_SCHEMA = _schema(
    ("seq", L), ("source", S), ("kind", S), ("url", S), ("fetched_at", T.TimestampType()), ("body", S),
)

RULES_SCHEMA = T.StructType([
    T.StructField("priority", I, True),
    T.StructField("label", S, True),
    T.StructField("keywords", T.ArrayType(S, True), True),
])

LOCATIONS_SCHEMA = _schema(("raw", S), ("name", S))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table by its declared schema; a missing path gives an empty typed table."""
    try:
        if fmt == "csv":
            return read_feed_csv(spark, path, schema)
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# CSV fields that stand for a missing value, as pandas reads them.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "-NaN", "-nan", "<NA>", "N/A", "n/a",
    "NA", "NULL", "null", "NaN", "nan", "None",
)

# Rows of one file are numbered below this many; the next file in name order starts above.
FILE_STRIDE = 1 << 33


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed UTF-8 CSV (an optional BOM is fine) by header name in any case, then cast.

    Quoted fields may hold commas and newlines.  Null-like tokens become null,
    and a number column that does not parse becomes null rather than failing.
    Without a ``seq`` column, rows are numbered by their place in the file, and
    the files of a folder follow each other by name.  A file that has none of
    the expected columns counts as no rows.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("encoding", "UTF-8").csv(path)
    )
    present = {c.lstrip("\ufeff").strip('"').lower(): c for c in raw.columns}
    if not any(f.name in present for f in schema.fields):
        return spark.createDataFrame([], schema)
    cols = []
    if "seq" in schema.names and "seq" not in present:
        names = sorted({f.rsplit("/", 1)[-1] for f in raw.inputFiles()})
        files = spark.createDataFrame(list(enumerate(map(unquote, names))), "_file_no long, _file string")
        # A file with quoted line breaks is read whole by one task, so the generated ids rise in file order.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit(FILE_STRIDE - 1))
        raw = raw.select("*", F.col("_metadata.file_name").alias("_file"), place.alias("_place")).join(files, "_file")
        raw = raw.withColumn("seq", F.col("_file_no") * F.lit(FILE_STRIDE) + F.col("_place"))
        cols.append(F.col("seq"))
    for f in schema.fields:
        if f.name == "seq" and cols:
            continue
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{present[f.name]}`")
        c = F.when(~c.isin(*CSV_NULL_TOKENS), c)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols).select(*schema.names)


def read_feed(spark: SparkSession, tables_dir: str, source: str, fmt: str = "parquet") -> DataFrame:
    """One board's stored feed, e.g. ``read_feed(spark, d, "detail")`` reads ``detail_feed``."""
    ext = "csv" if fmt == "csv" else "parquet"
    path = f"{tables_dir.rstrip('/')}/{source}_feed.{ext}"
    return read_table(spark, path, FEED_SCHEMAS[source], fmt)


def read_feeds(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {s: read_feed(spark, tables_dir, s, fmt) for s in SOURCES}


def read_postings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Merged postings as any job stored them, Parquet or CSV; ``published_at`` becomes text where it is a date."""
    if fmt == "csv":
        return spark.read.schema(BOARD_SCHEMA).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    try:
        rows = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], BOARD_SCHEMA)
        raise
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in BOARD_SCHEMA.fields])


def read_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored merged postings, one row per url."""
    return read_postings(spark, table_path(tables_dir, "board"))


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "payloads"), PAYLOAD_SCHEMA)


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "specialty_rules"), RULES_SCHEMA)


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "location_names"), LOCATIONS_SCHEMA)
