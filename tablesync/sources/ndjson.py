"""Newline-delimited JSON change files: export, strict load, validation, staging.

Change files hold one JSON object per line. Lines are checked against the
declared schema with Spark's JSON variant parser (``try_parse_json``), which
keeps the JSON token type of each field, so ``"id": "x1"`` or ``"id": 1.5`` is a
type error rather than a silently converted value. A line is valid when it is
one complete JSON object and each declared field, if present, is JSON null or
of its type: integers within 64 bits for ``id``, strings for text, and
timestamp text ``yyyy-MM-dd`` + ``T`` or space + ``HH:mm:ss`` with an optional
1-6 digit fraction for times. Absent fields load as NULL; undeclared fields
are ignored; strings are kept verbatim.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.schema import TOMBSTONE, TXN
from tablesync.sources import fs

# Timestamp text accepted in change files.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# Timestamp format written to change files: always six fractional digits.
TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# The three feeds and their declared line schemas.
FEED_TRANSACTIONS = "transactions"
FEED_TRANSACTIONS_HD = "transactions-hd"
FEED_ARCHIVE = "transactions-hd-arcv"
FEED_SCHEMAS = {FEED_TRANSACTIONS: TXN, FEED_TRANSACTIONS_HD: TXN, FEED_ARCHIVE: TOMBSTONE}

# '{ymd}/{feed}-{label}.json'; the longest feed name is tried first.
FILE_PATTERN = r"^(?:.*/)?([^/]+)/(transactions-hd-arcv|transactions-hd|transactions)-([^/]+)\.json$"


def file_parts(file: Column) -> tuple[Column, Column, Column]:
    """``ymd``, ``feed`` and ``label`` parsed from a change file path."""
    return (
        F.regexp_extract(file, FILE_PATTERN, 1),
        F.nullif(F.regexp_extract(file, FILE_PATTERN, 2), F.lit("")),
        F.regexp_extract(file, FILE_PATTERN, 3),
    )


def _timestamp(text: Column) -> Column:
    norm = F.regexp_replace(text, "T", " ")
    return F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).cast("timestamp_ntz")


# How a declared type is written in a line, and how its text becomes a value.
_WRITTEN = {T.LongType: "BIGINT", T.StringType: "STRING", T.TimestampNTZType: "STRING"}


def _value(field: Column, kind: Column, data_type: T.DataType) -> Column:
    """The typed value of one field, NULL where it is not written as ``data_type`` is."""
    written = _WRITTEN[type(data_type)]
    value = F.when(kind == written, F.variant_get(field, "$", written.lower()))
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(value.rlike(TIMESTAMP_TEXT), _timestamp(value))
    return value


def json_object(body: Column) -> Column:
    """An array with one struct: ``whole``, whether ``body`` is one complete JSON object, and its ``line`` variant.

    The array lets later steps bind the parsed line to a lambda variable instead of parsing again.
    """
    # The parser ignores what follows a value. As the first of two elements, the object must end
    # where the line does: the second one is the line's own hash, which no line can hold.
    framed = F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body), F.lit("]"))

    def split(both: Column) -> Column:
        ended = F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(body)
        whole = F.coalesce(ended, F.lit(False)) & body.rlike(r"^[ \t\r\n]*\{")
        return F.struct(F.when(whole, F.variant_get(both, "$[0]", "variant")).alias("line"), whole.alias("whole"))

    return F.transform(F.array(F.try_parse_json(framed)), split)


def validate_lines(lines: DataFrame, schema: T.StructType, body: str = "body", declared=lambda field: F.lit(True)) -> DataFrame:
    """Add ``_valid``, ``_reason`` and the typed fields of ``schema`` to each line.

    ``_reason`` is ``not_json`` when the body is not one complete JSON object,
    ``bad_type`` when a field has the wrong type, and NULL for a valid line.
    ``declared`` tells by column whether a line's feed declares a field; others load as NULL.
    The body is parsed once per line and each field taken out once: the results of each step
    are bound to a lambda variable.
    """

    def fields(parsed: Column) -> Column:
        found = [F.variant_get(parsed["line"], f"$.{f.name}", "variant").alias(f.name) for f in schema.fields]
        return F.struct(parsed["whole"].alias("whole"), *found)

    def typed(parsed: Column) -> Column:
        def field(f: T.StructField) -> Column:
            kind = F.schema_of_variant(parsed[f.name])
            return F.struct((kind.isNull() | (kind == "VOID")).alias("empty"), _value(parsed[f.name], kind, f.dataType).alias("value"))

        return F.struct(parsed["whole"].alias("whole"), *[F.when(declared(f.name), field(f)).alias(f.name) for f in schema.fields])

    def check(parsed: Column) -> Column:
        bad = F.lit(False)
        for f in schema.fields:
            bad = bad | (~parsed[f.name]["empty"] & parsed[f.name]["value"].isNull())
        reason = F.when(~parsed["whole"], F.lit("not_json")).when(F.coalesce(bad, F.lit(False)), F.lit("bad_type"))
        return F.struct(reason.alias("_reason"), *[parsed[f.name]["value"].alias(f.name) for f in schema.fields])

    checked = json_object(F.col(body))
    for step in (fields, typed, check):
        checked = F.transform(checked, step)
    # A generator's output is computed once, whatever filters follow; the array holds one element.
    return lines.select(*lines.columns, F.inline_outer(checked)).withColumn("_valid", F.col("_reason").isNull())


def validate_change_files(change_files: DataFrame) -> DataFrame:
    """Validate every landed line against the schema of its feed, in one pass over the lines.

    Adds ``feed``, ``label``, ``_valid``, ``_reason`` and the typed columns of
    both schemas (NULL where a feed lacks them). Lines whose path names no known
    feed are never valid: no schema can load them.
    """
    _, feed, label = file_parts(F.col("file"))
    with_feed = change_files.withColumn("feed", feed).withColumn("label", label)

    def declared(field: str) -> Column:
        return F.lit(field in TOMBSTONE.fieldNames()) | (F.col("feed") != FEED_ARCHIVE)

    checked = validate_lines(with_feed, TXN, declared=declared)
    reason = F.when(F.col("feed").isNull(), F.lit("not_json")).otherwise(F.col("_reason"))
    return checked.withColumn("_reason", reason).withColumn("_valid", reason.isNull())


def line_errors(change_files: DataFrame) -> DataFrame:
    """``file, line_no, reason`` of every line that cannot be loaded."""
    return validate_change_files(change_files).where(~F.col("_valid")).select(
        "file", "line_no", F.col("_reason").alias("reason")
    )


def staged_rows(change_files: DataFrame, feeds=(FEED_TRANSACTIONS, FEED_TRANSACTIONS_HD)) -> DataFrame:
    """Valid lines of the transaction feeds as typed rows with file, line_no and label."""
    _, feed, label = file_parts(F.col("file"))
    lines = change_files.withColumn("feed", feed).withColumn("label", label).where(F.col("feed").isin(*feeds))
    checked = validate_lines(lines, TXN)
    return checked.where("_valid").select("file", "line_no", "feed", "label", *TXN.fieldNames())


class LoadError(ValueError):
    """A strict load met a line that does not fit the declared schema."""


def load_lines_strict(lines: DataFrame, schema: T.StructType = TXN, body: str = "body") -> DataFrame:
    """Load lines strictly: every line must be valid, or the whole load fails.

    Runs one aggregate over the lines to find the first invalid one; on
    success returns the typed rows (a lazy DataFrame over the same lines).
    """
    checked = validate_lines(lines, schema, body)
    bad = checked.where(~F.col("_valid")).agg(F.count(F.lit(1)).alias("n"), F.min_by(body, F.col(body)).alias("line")).first()
    if bad and bad["n"]:
        raise LoadError(f"{bad['n']} line(s) do not fit the declared schema, e.g. {str(bad['line'])[:200]!r}")
    return checked.select(*schema.fieldNames())


def load_ndjson(spark: SparkSession, path: str, schema: T.StructType = TXN) -> DataFrame:
    """Load a change file (or the newest export of a window) strictly."""
    target = latest_export(spark, path) or path
    lines = spark.read.text(target).withColumnRenamed("value", "body")
    return load_lines_strict(lines, schema)


# -- export -------------------------------------------------------------------
def export_path(root: str, feed: str, ymd: str, label: str) -> str:
    return f"{root.rstrip('/')}/{ymd}/{feed}-{label}.json"


def export_ndjson(df: DataFrame, root: str, feed: str, ymd: str, label: str) -> str:
    """Write a window's rows as NDJSON under ``{root}/{ymd}/{feed}-{label}.json``.

    Every field is written, NULLs explicitly, and timestamps keep six
    fractional digits. Each export lands in a new attempt folder inside that
    path; readers take the newest attempt, so a rerun replaces the window's
    output without touching earlier attempts. Returns the attempt folder.
    """
    attempt = f"{export_path(root, feed, ymd, label)}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TIMESTAMP_WRITE_FORMAT)
        .option("timestampFormat", TIMESTAMP_WRITE_FORMAT)
        .json(attempt)
    )
    return attempt


def latest_export(spark: SparkSession, path: str) -> str | None:
    """The newest attempt folder of an export path, if it has any."""
    attempts = [n for n in fs.list_names(spark, path) if n.startswith("attempt-")]
    return f"{path.rstrip('/')}/{attempts[-1]}" if attempts else None


def stage_batch(spark: SparkSession, rows: DataFrame, staging_root: str, table: str, label: str) -> tuple[str, DataFrame]:
    """Write a typed staging copy of a batch and register it as ``{table}_{label}``.

    The view is replaced when the same label is staged again. Returns the
    staging folder (to drop after a successful merge) and the staged rows.
    """
    folder = f"{staging_root.rstrip('/')}/{table}_{label}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(folder)
    staged = spark.read.schema(rows.schema).parquet(folder)
    staged.createOrReplaceTempView(f"{table}_{label}")
    return folder, staged


def drop_staging(spark: SparkSession, folder: str, view: str) -> None:
    """Drop a staging view and the folder this run wrote for it."""
    spark.catalog.dropTempView(view)
    fs.delete_tree(spark, folder)
