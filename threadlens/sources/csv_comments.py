"""Load a CSV export of comments with a declared schema and a quarantine for bad lines.

The export is UTF-8 CSV with a header, RFC 4180 quoting (quotes doubled), newlines kept
inside quoted fields, NULL as an empty unquoted field and '' as a quoted empty field.
Nothing is inferred or trimmed.  Lines that do not fit the schema are kept, raw, in a
quarantine table instead of being returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.sources.tables import COMMENT_COLUMNS, COMMENTS_SCHEMA

CORRUPT = "_raw_line"
# Marker for an empty unquoted field; it cannot occur in text because it holds a NUL.
_NULL_MARK = "\u0000null\u0000"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "enforceSchema": "true",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_comments_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): typed comment rows, and raw lines that failed the schema."""
    schema = T.StructType(list(COMMENTS_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    # Files are parsed whole in multi-line mode; caching keeps the corrupt-record column
    # consistent between the two filters below.
    raw = raw.cache()
    good = raw.where(F.col(CORRUPT).isNull()).select(*COMMENT_COLUMNS)
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    return good, bad


def write_comments_csv(comments: DataFrame, path: str) -> None:
    """Write comments in the export's CSV dialect."""
    comments.select(*COMMENT_COLUMNS).write.options(**WRITE_OPTIONS).mode("overwrite").csv(path)


def load_comments(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read the CSV export, write the rows as Parquet and the failures as a quarantine; return the rows."""
    good, bad = read_comments_csv(spark, csv_path)
    good.write.mode("overwrite").parquet(f"{out_dir}/comments")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(COMMENTS_SCHEMA).parquet(f"{out_dir}/comments")
