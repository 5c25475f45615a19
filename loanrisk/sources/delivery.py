"""Delivered pipe-delimited text: parsing with a strict validity rule, a
quarantine for damaged lines, and registration of raw text as an external table.

A line is valid when it splits on '|' into exactly the layout's number of
fields (quotes are ordinary text and nothing is trimmed) and every non-empty
field fits its column: an int is an optional '-' and digits within 32 bits; a
decimal(p,s) is an optional '-', at most p-s integer digits, and optionally a
'.' with at most s fraction digits. Empty fields are NULL. Validation is a
projection of built-in expressions, so parsing scales with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.schemas import ddl, struct_type

QUARANTINE_COLUMNS = ["line_id", "source_file", "line_number", "line", "reason"]


def _field_pattern(dtype: str) -> str | None:
    if dtype == "int":
        return r"^-?[0-9]+\z"
    if dtype.startswith("decimal("):
        precision, scale = (int(x) for x in dtype[len("decimal(") : -1].split(","))
        whole = precision - scale
        return rf"^-?([0-9]{{1,{whole}}}(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})\z"
    return None


def parse_lines(lines: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Split and type each line; adds `reason` (NULL for valid lines).

    Output: line_id, source_file, line_number, line, reason, then the layout's
    columns (typed, NULL where the line is invalid). The work is done in
    narrow steps (raw fields, then typed values and validity flags, then the
    reason) so that each field is split, cast and checked exactly once.
    """
    width = len(columns)
    keep = ["line_id", "source_file", "line_number", "line"]
    split = lines.select(*keep, F.split(F.col("line"), r"\|", -1).alias("_fields"))
    count_ok = F.size("_fields") == F.lit(width)
    # Fields are only read when the count is right, so no index is out of range.
    raw = split.select(
        *keep,
        count_ok.alias("_count_ok"),
        *[F.when(count_ok & (F.col("_fields")[i] != F.lit("")), F.col("_fields")[i]).alias(f"_raw{i}")
          for i in range(width)],
    )
    typed, flags = [], []
    for i, (name, dtype) in enumerate(columns):
        text = F.col(f"_raw{i}")
        pattern = _field_pattern(dtype)
        if pattern is None:
            typed.append(text.alias(name))
            continue
        value = text.try_cast(dtype)
        typed.append(value.alias(name))
        flags.append((name, (text.isNull() | (text.rlike(pattern) & value.isNotNull())).alias(f"_ok{i}"), i))
    checked = raw.select(*keep, "_count_ok", *typed, *[flag for _, flag, _ in flags])
    reason = F.when(F.col("line").isNull() | (F.col("line") == F.lit("")), F.lit("blank_line")).when(
        ~F.col("_count_ok"), F.lit("field_count")
    )
    for name, _, i in flags:
        reason = reason.when(~F.col(f"_ok{i}"), F.lit(f"bad_{name}"))
    return checked.select(*keep, reason.alias("reason"), *[name for name, _ in columns])


def valid_rows(parsed: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One typed row per valid line, with its line_id."""
    return parsed.where(F.col("reason").isNull()).select("line_id", *[name for name, _ in columns])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their id, file, position, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_text(spark: SparkSession, path: str, columns: list[tuple[str, str]], corrupt_column: str | None = None):
    """Read headerless pipe-delimited text with a fixed schema (no quoting, empty
    field = NULL). With `corrupt_column`, damaged lines keep their raw text there."""
    schema = struct_type(columns)
    reader = spark.read.option("sep", "|").option("quote", "").option("nullValue", "").option("header", "false")
    if corrupt_column:
        from pyspark.sql import types as T

        schema = T.StructType([*schema.fields, T.StructField(corrupt_column, T.StringType(), True)])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def write_raw_text(lines: DataFrame, path: str) -> str:
    """Write the delivered lines as plain text files at `path`."""
    lines.select("line").write.mode("overwrite").text(path)
    return path


def register_external_text_table(
    spark: SparkSession, database: str, name: str, columns: list[tuple[str, str]], path: str
) -> str:
    """(Re-)register raw pipe-delimited files as an external table; dropping the
    table leaves the files in place."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({ddl(columns)}) USING csv "
        f"OPTIONS (sep '|', quote '', nullValue '', header 'false') LOCATION '{path}'"
    )
    return table
