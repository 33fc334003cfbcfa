"""Statement CSV files: reading with a fixed all-text schema and writing one
folder per account key.

CSV options are fixed here for both directions: a doubled quote escapes a
quote inside a quoted field, quoted fields may hold newlines, and surrounding
white space is kept.  Spark's defaults would corrupt all three.  An empty
field reads as null.  Files that people exported differ in their columns, so
they are read by header name from their whole text (``functions.csv_text``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import key_all
from ledgerflow.functions.csv_text import field, header_names, records
from ledgerflow.schemas import BANK_COLUMNS, BANK_EXPORT_SCHEMA, CARD_COLUMNS, CARD_EXPORT_SCHEMA

CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE = {"header": "true", "escape": '"', "quote": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def statement_columns(kind: str) -> list[str]:
    return BANK_COLUMNS if kind == "bank" else CARD_COLUMNS


def absent_columns(content: Column, kind: Column) -> Column:
    """The statement columns of the file's kind (banking or credit) that its header lacks."""
    expected = F.when(kind == "banking", F.array(*map(F.lit, BANK_COLUMNS))).when(kind == "credit", F.array(*map(F.lit, CARD_COLUMNS)))
    return F.array_except(expected, header_names(content))


def file_records(files: DataFrame, columns: Sequence[str], content: str = "content") -> DataFrame:
    """One row per record of each CSV file in ``content``: the other columns
    of ``files``, the record's ``line_no`` below the header, and its text under
    each of ``columns``, wherever the file has it.  Files without a Date column
    give no rows."""
    keep = [name for name in files.columns if name != content]
    dated = files.withColumn("_names", header_names(F.col(content))).where(F.array_contains("_names", "Date"))
    lines = dated.select(*keep, "_names", F.posexplode(records(F.col(content))).alias("line_no", "_record")).where("line_no > 0")
    return lines.select(*keep, "line_no", *(field(F.col("_record"), F.col("_names"), name).alias(name) for name in columns))


def read_statement_csv(spark: SparkSession, paths: str | list[str], kind: str = "bank") -> DataFrame:
    """Statement CSV files with a header row, every column as text, plus the
    file each row came from (``source_file``) and, for files in folders written
    by ``write_statement_csv``, the account's ``kind`` and ``account_key``.
    Columns are found by the names in each file's own header, so files with
    other orders can be read in one call; a column that a file lacks is null,
    and others are left out.  A file is read as one text."""
    path = F.col("_metadata.file_path")
    files = spark.read.text(paths, wholetext=True).select(F.col("value").alias("content"), path.alias("source_file"))
    folder = {name: F.nullif(F.url_decode(F.regexp_extract(F.col("source_file"), f"/{name}=([^/]*)/", 1)), F.lit(""))
              for name in ("kind", "account_key")}
    columns = statement_columns(kind)
    return file_records(files, columns).select(*columns, *(value.alias(name) for name, value in folder.items()), "source_file")


def as_statement_text(df: DataFrame, kind: str = "bank") -> DataFrame:
    """Project landed export rows onto the fixed statement schema: lineage as
    typed ids, statement columns as verbatim text with '' as null."""
    schema = BANK_EXPORT_SCHEMA if kind == "bank" else CARD_EXPORT_SCHEMA
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.dataType.simpleString() == "string":
            c = F.when(c != "", c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_statement_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write rows as CSV with a header.  With ``partition_by``, a rewrite
    replaces only the partitions present in ``df``, and each folder's rows are
    brought together first: a folder gets one file, or several where adaptive
    execution splits it for its size."""
    if partition_by:
        df = df.hint("rebalance", *(F.col(c) for c in partition_by))
    writer = df.write.mode("overwrite").options(**CSV_WRITE)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


def with_account_key(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach each row's account ``kind``, ``account_name`` and storage key
    (every character outside ASCII letters and digits as '_').  Keys of
    different accounts can collide, so rows keep account_id and name."""
    names = accounts.select("account_id", "kind", "account_name", key_all("account_name").alias("account_key"))
    return rows.join(names, "account_id", "left")


def read_written_statements(spark: SparkSession, root: str, kind: str, schema) -> DataFrame:
    """One kind's folder of a written statement tree, with its partition
    columns (``kind``, ``account_key``) restored."""
    return (spark.read.schema(schema).options(**CSV_READ).option("basePath", root)
                 .csv(f"{root}/kind={kind}"))
