"""Delivered CSV feeds: parse landing lines into typed bronze rows.

A delivery is a set of CSV files under ``source_crm/`` and ``source_erp/``
whose names carry the feed, a ``yyyymmdd`` date and a sequence number. Its
lines are held as rows ``(file_name, line_no, line)``, either read from files
with :func:`landing_lines_from_files` or stored as a table.

Rules, per data line (line 1 of each file is a header and is skipped): a
trailing carriage return is removed; the line is split at every comma (quotes
mean nothing); it is bad unless it has exactly as many fields as the feed has
columns and every non-empty field converts to its column type. Empty fields
are NULL and strings are kept exactly. A file with more than ``max_errors``
bad lines loads nothing.

Lines are parsed once, in one projection (:func:`parse_lines`). A load stores
that parse, divided by feed and with the reason beside each bad line
(:func:`store_lines`); the files' status, the typed rows of every feed and the
rejected lines all come from the stored parse. Failed files are joined back
with a size-checked broadcast, so a very large file never has to fit in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType, StringType, TimestampNTZType

from tidemart.operators.joins import lookup_join
from tidemart.schemas import BRONZE_SCHEMAS, FEED_TABLES
from tidemart.session import checkpoint_dir

# A file with more bad lines than this loads nothing.
MAX_BAD_LINES = 10



FEED_PATTERN = r"([^/]*)_[0-9]{8}_[^/]*$"


# The parsing rules are written as Spark SQL expression text and handed to
# ``selectExpr`` in one call per projection: one expression per field, built
# from the declared bronze schemas.

_FIELDS = "__fields"
_SPLIT_SQL = f"split(if(endswith(line, char(13)), left(line, length(line) - 1), line), ',', -1) AS {_FIELDS}"
_FEED_SQL = f"regexp_extract(file_name, '{FEED_PATTERN}', 1) AS feed"
_INT_SQL = "'^-?[0-9]+\\\\z'"
_DATE_SQL = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}\\\\z'"
_TS_SQL = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\\\\z'"


def _parsed_sql(raw: str, dtype: DataType) -> str | None:
    """SQL for a non-empty field converted to ``dtype`` (NULL when it does not convert)."""
    if isinstance(dtype, StringType):
        return None
    if isinstance(dtype, (IntegerType, LongType)):
        return f"CASE WHEN {raw} RLIKE {_INT_SQL} THEN try_cast({raw} AS {dtype.simpleString()}) END"
    if isinstance(dtype, DateType):
        return f"CASE WHEN {raw} RLIKE {_DATE_SQL} THEN try_to_date({raw}, 'yyyy-MM-dd') END"
    if isinstance(dtype, TimestampNTZType):
        time_ok = (f"(length({raw}) = 10 OR (int(substr({raw}, 12, 2)) <= 23 AND int(substr({raw}, 15, 2)) <= 59"
                   f" AND int(substr({raw}, 18, 2)) <= 59))")
        return (f"CASE WHEN {raw} RLIKE {_TS_SQL} AND {time_ok} "
                f"THEN try_to_date(substr({raw}, 1, 10), 'yyyy-MM-dd') END")
    raise TypeError(f"unsupported feed column type {dtype}")


def _value_sql(raw: str, dtype: DataType) -> str:
    """SQL for the typed value of a field: NULL when empty."""
    if isinstance(dtype, StringType):
        return f"CASE WHEN {raw} <> '' THEN {raw} END"
    parsed = _parsed_sql(raw, dtype)
    if isinstance(dtype, TimestampNTZType):
        secs = (f"CASE WHEN length({raw}) > 10 THEN int(substr({raw}, 12, 2)) * 3600"
                f" + int(substr({raw}, 15, 2)) * 60 + int(substr({raw}, 18, 2)) ELSE 0 END")
        parsed = f"timestampadd(SECOND, {secs}, CAST({parsed} AS TIMESTAMP_NTZ))"
    return f"CASE WHEN {raw} <> '' THEN {parsed} END"


def _reason_sql(table: str) -> str:
    """SQL giving ``field_count``, ``conversion`` or NULL (good) for a line of ``table``'s feed."""
    fields = BRONZE_SCHEMAS[table].fields
    checks = []
    for i, f in enumerate(fields):
        parsed = _parsed_sql(f"{_FIELDS}[{i}]", f.dataType)
        if parsed is not None:
            checks.append(f"({_FIELDS}[{i}] <> '' AND ({parsed}) IS NULL)")
    bad = " OR ".join(checks) if checks else "FALSE"
    return (f"CASE WHEN coalesce(size({_FIELDS}), -1) <> {len(fields)} THEN 'field_count' "
            f"WHEN {bad} THEN 'conversion' END")


def parse_lines(landing: DataFrame, feeds: dict[str, str] = FEED_TABLES) -> DataFrame:
    """Every line with its ``feed``, its ``__fields`` and a ``reason`` (NULL when the line is good).

    Reasons are ``field_count`` (a NULL line included), ``conversion`` and ``unknown_feed``. Header lines
    have neither fields nor reason; they stay so that a file without data lines is seen.
    """
    branches = " ".join(f"WHEN '{feed}' THEN {_reason_sql(table)}" for feed, table in feeds.items())
    reason = f"CASE WHEN line_no > 1 THEN CASE feed {branches} ELSE 'unknown_feed' END END AS reason"
    return (landing.selectExpr("file_name", "line_no", "line", _FEED_SQL, _SPLIT_SQL)
            .selectExpr("file_name", "line_no", "line", "feed", f"if(line_no > 1, {_FIELDS}, NULL) AS {_FIELDS}", reason))


def store_lines(landing: DataFrame) -> DataFrame:
    """:func:`parse_lines` written once under the session's checkpoint folder, divided by feed.

    Good lines keep only their fields and bad ones only their text.
    """
    spark = landing.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/landing-{uuid.uuid4().hex}"
    known = ", ".join(f"'{feed}'" for feed in FEED_TABLES)
    parsed = parse_lines(landing).selectExpr(
        "file_name", "line_no", "feed", "reason", "if(reason IS NULL, NULL, line) AS line",
        f"if(reason IS NULL, {_FIELDS}, NULL) AS {_FIELDS}", f"if(feed IN ({known}), feed, 'other') AS __part")
    parsed.write.partitionBy("__part").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def classify_lines(landing: DataFrame, feeds: dict[str, str] = FEED_TABLES) -> DataFrame:
    """Data lines with ``feed`` and ``reason`` (NULL when the line is good)."""
    return parse_lines(landing, feeds).where("line_no > 1").select("file_name", "line_no", "feed", "line", "reason")


def parsed_status(parsed: DataFrame, max_errors: int = MAX_BAD_LINES) -> DataFrame:
    """:func:`file_status` of parsed lines."""
    stats = parsed.groupBy("file_name", "feed").agg(
        F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"),
        F.count("reason").alias("bad_lines"))
    data, bad = F.col("data_lines"), F.col("bad_lines")
    loaded = bad <= F.lit(max_errors)
    return stats.select(
        "file_name", "feed", data.alias("data_lines"), bad.alias("bad_lines"),
        F.when(loaded, data - bad).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
    )


def file_status(landing: DataFrame, max_errors: int = MAX_BAD_LINES) -> DataFrame:
    """Per delivered file: feed, data lines, bad lines, rows loaded and ``loaded`` or ``failed``.

    One aggregation over all lines, combined map-side per file.
    """
    return parsed_status(parse_lines(landing), max_errors)


def failed_files(status: DataFrame) -> DataFrame:
    """The files of a :func:`file_status` result that load nothing (column ``__failed_file``)."""
    return status.where(F.col("status") == F.lit("failed")).select(F.col("file_name").alias("__failed_file"))


def parsed_rejects(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """:func:`rejected_lines` of parsed lines with their files' status."""
    flagged = lookup_join(parsed.where(F.col("reason").isNotNull()), failed_files(status).withColumn("__flag", F.lit(True)),
                          "file_name", "__failed_file")
    return flagged.select("file_name", "line_no", "feed", "line", "reason",
                          F.coalesce(F.col("__flag"), F.lit(False)).alias("file_failed"))


def rejected_lines(landing: DataFrame, max_errors: int = MAX_BAD_LINES) -> DataFrame:
    """Every bad data line with its file, line number, feed, text, reason and whether its file failed."""
    parsed = store_lines(landing)
    return parsed_rejects(parsed, parsed_status(parsed, max_errors))


def quarantine_summary(landing: DataFrame) -> DataFrame:
    """Rejected lines per delivery date, feed and reason, with their share of the delivered data lines.

    One count over the classified lines by date, feed and reason; the delivered lines are the sum
    over a date and feed's reasons, good lines included.
    """
    date = F.try_to_date(F.regexp_extract("file_name", "_([0-9]{8})_[^/]*$", 1), "yyyyMMdd")
    counts = (classify_lines(landing).groupBy(date.alias("delivery_date"), "feed", "reason")
              .agg(F.count("*").alias("rejected_lines")))
    delivered = Window.partitionBy("delivery_date", "feed")
    return (counts.withColumn("data_lines", F.sum("rejected_lines").over(delivered))
            .where(F.col("reason").isNotNull())
            .withColumn("rejected_share", F.col("rejected_lines") / F.col("data_lines")))


def parsed_feed(parsed: DataFrame, feed: str, status: DataFrame) -> DataFrame:
    """:func:`ingest_feed` of stored lines with their files' status; only the feed's own part is read."""
    fields = BRONZE_SCHEMAS[FEED_TABLES[feed]].fields
    values = [f"{_value_sql(f'{_FIELDS}[{i}]', field.dataType)} AS {field.name}" for i, field in enumerate(fields)]
    good = parsed.where((F.col("__part") == feed) & F.col("reason").isNull() & (F.col("line_no") > 1))
    return lookup_join(good, failed_files(status), "file_name", "__failed_file", how="left_anti").selectExpr(
        "file_name", "line_no", *values)


def ingest_feed(landing: DataFrame, feed: str, max_errors: int = MAX_BAD_LINES) -> DataFrame:
    """Typed rows of the good lines of one feed's loaded files: file_name, line_no, then the columns."""
    parsed = store_lines(landing.where(F.regexp_extract("file_name", FEED_PATTERN, 1) == feed))
    return parsed_feed(parsed, feed, parsed_status(parsed, max_errors))


def landing_lines_from_files(spark: SparkSession, root: str, patterns: Sequence[str] = ("*/*.csv",)) -> DataFrame:
    """Read delivered CSV files under ``root`` as landing lines ``(file_name, line_no, line)``.

    ``file_name`` is the file's folder and name (``source_crm/<file>.csv``). Files are read as text split
    on ``\\n`` only, so a carriage return stays on its line for the parser to
    remove; a leading byte-order mark is dropped by the reader, and as it can
    only precede the header line, no data line changes. Line numbers are
    exact even when a large file is split across
    tasks: each split's lines are counted, the counts are prefix-summed per
    file (one row per split), and each line adds its position in its split.
    """
    base = root.rstrip("/")
    paths = [f"{base}/{p}" for p in patterns]
    text = (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("__path"),
                    F.col("_metadata.file_block_start").alias("__block"),
                    F.monotonically_increasing_id().alias("__pos")))
    splits = (text.groupBy("__path", "__block")
              .agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")))
    w = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    splits = splits.select(F.concat_ws("|", "__path", F.col("__block").cast("string")).alias("__split"),
                           "__before", "__first")
    keyed = text.withColumn("__split", F.concat_ws("|", "__path", F.col("__block").cast("string")))
    numbered = lookup_join(keyed, splits, "__split", "__split")
    rel = F.regexp_extract(F.col("__path"), r"([^/]+/[^/]+)$", 1)
    return numbered.select(
        rel.alias("file_name"),
        (F.col("__before") + (F.col("__pos") - F.col("__first")) + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )
