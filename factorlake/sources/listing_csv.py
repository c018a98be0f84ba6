"""Exchange listing files: EUC-KR CSV with the exchange's Korean header names.

Layout read: ``<folder>/snapshot_id=<stamp>/<any>.csv``, one or more files per
snapshot. Columns may come in any order and files may carry extra columns, so
columns are bound by header *name* per file, never by position:

1. every file is read as untyped text columns ``_c0.._cN``, as many as the widest
   line has; a file is one exchange listing and is read by one task, so quoted
   names may hold line breaks;
2. each file's first record is its header, whatever names it holds, and gives the
   position of every named column (one small row per file);
3. the other records pick their fields by those positions and are cast to types.

A file that lacks a required column, or has no line at all, fails the read with its path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exchange header names and the listing columns they fill (header text, column, type).
HEADER_COLUMNS = [
    ("종목코드", "code", "string"),
    ("종목명", "name", "string"),
    ("종가", "close_price", "bigint"),
    ("대비", "change", "bigint"),
    ("등락률", "change_rate", "double"),
    ("시가", "open_price", "bigint"),
    ("고가", "high_price", "bigint"),
    ("저가", "low_price", "bigint"),
    ("거래량", "volume", "bigint"),
    ("거래대금", "trade_value", "bigint"),
    ("시가총액", "market_cap", "bigint"),
    ("상장주식수", "listed_shares", "bigint"),
    ("시장구분", "market", "string"),
    ("소속부", "section", "string"),
]

# Columns returned by the reader, in order.
OUTPUT_COLUMNS = [
    "snapshot_id", "code", "name", "close_price", "volume", "market_cap", "listed_shares", "market",
]
REQUIRED_HEADERS = [h for h, c, _ in HEADER_COLUMNS if c in OUTPUT_COLUMNS]

DEFAULT_ENCODING = "EUC-KR"


def _raw_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)])


def _widest(spark: SparkSession, folder: str) -> int:
    """Most columns that any line of the files can have; a comma is the same byte in every supported charset."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    commas = F.octet_length("value") - F.octet_length(F.replace("value", F.lit(",")))
    return (lines.agg(F.max(commas)).first()[0] or 0) + 1


def _plain_path(file: str) -> str:
    """A file's path in one spelling: Spark writes local ones as ``file:/`` or ``file:///``."""
    return re.sub(":/+", ":/", file, count=1)


def read_listing_csv(spark: SparkSession, folder: str, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Typed listing rows of every CSV file under ``folder``, bound to columns by header name."""
    # Legacy charsets (EUC-KR among them) are accepted by the CSV reader only with this flag,
    # which must still be set when the job runs.
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    width = _widest(spark, folder)
    raw = (
        spark.read.schema(_raw_schema(width))
        .option("header", "false")
        .option("multiLine", "true")
        .option("encoding", encoding)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
        .select(F.col("_metadata.file_path").alias("_file"), F.array(*[f"_c{i}" for i in range(width)]).alias("_cells"))
    )
    cells = F.col("_cells")
    first = raw.withColumn("_order", F.monotonically_increasing_id()).groupBy("_file")
    headers = first.agg(F.min_by("_cells", "_order").alias("_cells")).select(
        "_file",
        F.col("_cells").alias("_header"),
        *[
            F.array_position(cells, F.lit(h)).cast("int").alias(f"_pos_{c}")
            for h, c, _ in HEADER_COLUMNS
            if c in OUTPUT_COLUMNS
        ],
    )
    required = [F.col(f"_pos_{c}") for _, c, _ in HEADER_COLUMNS if c in OUTPUT_COLUMNS]
    complete = headers.where(~F.array_contains(F.array(*required), 0)).select("_file").collect()
    # a file without a line gives no row at all, but it is listed
    missing = sorted({_plain_path(file) for file in raw.inputFiles()} - {_plain_path(row[0]) for row in complete})
    if missing:
        raise ValueError(
            "listing files miss required columns "
            f"({', '.join(REQUIRED_HEADERS)}): {', '.join(missing[:20])}"
        )
    data = raw.join(headers, "_file").where("not _cells <=> _header")
    typed = {c: t for _, c, t in HEADER_COLUMNS}
    fields = [
        F.element_at(cells, F.col(f"_pos_{c}")).cast(typed[c]).alias(c)
        if typed[c] == "string"
        else F.trim(F.element_at(cells, F.col(f"_pos_{c}"))).try_cast(typed[c]).alias(c)
        for c in OUTPUT_COLUMNS[1:]
    ]
    snapshot = F.regexp_extract("_file", r"snapshot_id=([^/]+)/", 1)
    return data.select(snapshot.alias("snapshot_id"), *fields)


def write_listing_csv(
    listings: DataFrame, folder: str, column_order: list[str] | None = None, encoding: str = DEFAULT_ENCODING
) -> None:
    """Write listing rows as one EUC-KR CSV file per snapshot with Korean header names.

    ``column_order`` lists listing columns (default: all known ones, in header
    order); any extra columns of ``listings`` that are not listing columns are
    written after them under their own names.
    """
    known = [c for _, c, _ in HEADER_COLUMNS]
    order = column_order or known
    header_of = {c: h for h, c, _ in HEADER_COLUMNS}
    extra = [c for c in listings.columns if c not in known and c != "snapshot_id"]
    out = listings.repartition("snapshot_id").select(
        "snapshot_id",
        *[F.col(c).cast("string").alias(header_of[c]) for c in order],
        *[F.col(c).cast("string") for c in extra],
    )
    listings.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    (
        out.write.mode("overwrite")
        .partitionBy("snapshot_id")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", encoding)
        .option("escape", '"')
        .csv(folder)
    )
