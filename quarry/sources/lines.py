"""Parsers for delimited text files landed as lines.

Input is a lines table ``(file_name string, line_no long, line string)`` -
either the landing table or :func:`read_text_lines` over real files.  Each
parser keeps the file and line of every row, returns the parsed rows, and
returns the lines that do not parse with a reason, ready to be written to a
quarantine table.  Parsing is column expressions only: split, pattern tests
and casts run in the JVM over whole partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An unsigned decimal integer, and a finite decimal number with an optional exponent.
UNSIGNED = r"^[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Most file splits whose line counts are broadcast; at about 200 bytes each, 20 MB.
BROADCAST_SPLITS = 100_000


@dataclass
class Parsed:
    rows: DataFrame
    rejected: DataFrame  # file_name, line_no, line, reason


def read_text_lines(spark: SparkSession, path: str, root: str | None = None, line_end: str | None = None) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)`` with 0-based line numbers.

    Files are split across tasks.  Within a split Spark keeps line order, so a
    line's number is its position in the split plus the lines of the earlier
    splits of the same file; the per-split line counts (one small row per
    split) give those offsets.  ``file_name`` is relative to ``root`` when
    given.  Lines end at ``line_end``; by default at ``\\n``, ``\\r`` or ``\\r\\n``
    (Spark's text reader), so that no carriage return remains at a line's end.
    """
    raw = spark.read.text(path, lineSep=line_end).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    w = raw.groupBy("path", "block").agg(F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    offsets = w.withColumn(
        "offset", F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    ).select("path", "block", "first_mid", F.coalesce("offset", F.lit(0)).alias("offset")).persist()
    # Only so few splits travel to every task; then the lines stay where they are, and in order.
    few = offsets.count() <= BROADCAST_SPLITS
    numbered = raw.join(F.broadcast(offsets) if few else offsets, ["path", "block"]).select(
        "path", (F.col("offset") + F.col("mid") - F.col("first_mid")).alias("line_no"), "line"
    )
    name = F.col("path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(
            F.regexp_replace(F.col("path"), "^.*?" + _quote(prefix.split("://")[-1]), "")
        )
    return numbered.select(name.alias("file_name"), F.col("line_no").cast("long"), "line")


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)


def strip_trailing(line: Column) -> Column:
    """The line without trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(line, "[ \\t\\r]+$", "")


def tokens(line: Column, separator: str) -> Column:
    """Tokens after removing trailing white space; empty lines give no tokens."""
    s = strip_trailing(line)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, separator))


def all_match(arr: Column, pattern: str) -> Column:
    return F.forall(arr, lambda t: t.rlike(pattern))


def as_doubles(arr: Column) -> Column:
    """Tokens as doubles; a token that is not a number gives null.

    ``try_cast`` keeps a shared subexpression safe to evaluate on lines that
    an earlier check has already rejected.
    """
    return F.transform(arr, lambda t: t.try_cast("double"))


def under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix))


def parse_edges(lines: DataFrame, separator: str = "[ \\t]+") -> Parsed:
    """Lines of at least two fields whose first two are unsigned 64-bit integers.

    ``separator`` is a regular expression; further fields are ignored.
    """
    tagged = lines.select("file_name", "line_no", "line", tokens(F.col("line"), separator).alias("t"))
    t = F.col("t")
    reason = (
        F.when(F.size(t) == 0, "empty")
        .when(F.size(t) < 2, "too_few_fields")
        .when(~t[0].rlike(UNSIGNED) | ~t[1].rlike(UNSIGNED), "not_an_id")
        .when(t[0].try_cast("long").isNull() | t[1].try_cast("long").isNull(), "id_out_of_range")
    )
    tagged = tagged.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", t[0].cast("long").alias("src"), t[1].cast("long").alias("dst")
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return Parsed(rows, rejected)


def parse_vectors(lines: DataFrame, dim: int, separator: str = "[ \\t]+",
                  non_negative: bool = False) -> Parsed:
    """Lines of exactly ``dim`` finite decimal numbers, as ``vec array<double>``."""
    tagged = lines.select("file_name", "line_no", "line", tokens(F.col("line"), separator).alias("t"))
    t = F.col("t")
    reason = (
        F.when(F.size(t) == 0, "empty")
        .when(F.size(t) != dim, "wrong_count")
        .when(~all_match(t, DECIMAL), "not_a_number")
        .when(F.exists(as_doubles(t), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), "not_finite")
    )
    if non_negative:
        reason = reason.when(F.exists(as_doubles(t), lambda x: x < 0), "negative")
    tagged = tagged.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select("file_name", "line_no", as_doubles(t).alias("vec"))
    rejected = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return Parsed(rows, rejected)


def parse_ratings(lines: DataFrame) -> Parsed:
    """Tab-separated ``user, item, rating`` lines; ``seq`` is the line number.

    The dataset comes from the file name: 'train' for '-train-', 'val' for
    '-val-'.  Ids stay as written and ratings are not range-checked.
    """
    tagged = lines.select("file_name", "line_no", "line", tokens(F.col("line"), "\\t").alias("t"))
    t = F.col("t")
    dataset = (
        F.when(F.col("file_name").contains("-train-"), "train")
        .when(F.col("file_name").contains("-val-"), "val")
    )
    reason = (
        F.when(F.size(t) == 0, "empty")
        .when(F.size(t) != 3, "wrong_count")
        .when(~t[0].rlike(UNSIGNED) | ~t[1].rlike(UNSIGNED), "not_an_id")
        .when(t[0].try_cast("long").isNull() | t[1].try_cast("long").isNull(), "id_out_of_range")
        .when(~t[2].rlike(DECIMAL), "not_a_number")
        .when(F.isnan(t[2].try_cast("double")) | (F.abs(t[2].try_cast("double")) == F.lit(float("inf"))), "not_finite")
        .when(dataset.isNull(), "unknown_dataset")
    )
    tagged = tagged.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").alias("seq"), dataset.alias("dataset"),
        t[0].cast("long").alias("user_id"), t[1].cast("long").alias("item_id"), t[2].cast("double").alias("rating"),
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return Parsed(rows, rejected)


def parse_names(lines: DataFrame) -> DataFrame:
    """One name per line; the line number is the id and the line is kept as stored."""
    return lines.select(F.col("line_no").alias("show_id"), F.col("line").alias("name"))


def write_parsed(parsed: Parsed, rows_path: str, quarantine_path: str) -> DataFrame:
    """Write parsed rows and the quarantine; return the parsed rows read back."""
    parsed.rejected.write.mode("overwrite").parquet(quarantine_path)
    parsed.rows.write.mode("overwrite").parquet(rows_path)
    return parsed.rows.sparkSession.read.parquet(rows_path)
