"""Line-based CSV ingestion for bar files, so that every rejected line can be traced and repaired.

Spark's CSV reader silently converts malformed numbers to nulls, and it accepts literals such as
``12d`` or ``0x1p3``. Lines are therefore validated against a strict grammar first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import finite
from barloom.operators.cleaning import nullify_nonfinite
from barloom.operators.joins import join_lookup
from barloom.runtime import materialize
from barloom.schema import ASSET, KEY, MINUTE, TS, VALUES, WEIGHT
from barloom.sources.table import Table

# File format: field order, header prefix, and the allowed pattern for each field type.
FIELDS = (TS, ASSET, *VALUES)
HEADER_START = "timestamp,"
PADDING = " \t\r"
TS_PATTERN = r"[0-9]{1,10}"
ASSET_PATTERN = r"[0-9]{1,18}"
NUMBER_PATTERN = (
    r"(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan|-?inf))?"
)

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
STAGED_PERIOD_DAYS = 32


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder, with ``line_id`` ordered by modification time, path and line number.

    Large files are read in parallel splits; only the per-split line counts are sorted.
    """
    split_keys = ["_modified", "_path", "_start"]
    lines_df = materialize(
        spark.read.text(folder, lineSep="\n").select(
            F.col("_metadata.file_modification_time").alias("_modified"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("_metadata.file_name").alias("file_name"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias("line_text"),
        )
    )
    counts_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("_lines"), F.max("_serial").alias("_last")
    )
    offsets_df = counts_df.select(
        *split_keys,
        (F.sum("_lines").over(Window.orderBy(*split_keys)) - F.col("_last")).alias(
            "_to_id"
        ),
        (
            F.sum("_lines").over(Window.partitionBy("_path").orderBy("_start"))
            - F.col("_last")
        ).alias("_to_no"),
    )
    return join_lookup(lines_df, offsets_df, split_keys, ["_serial"]).select(
        (F.col("_serial") + F.col("_to_id")).alias("line_id"),
        "file_name",
        (F.col("_serial") + F.col("_to_no")).cast("int").alias("line_no"),
        "line_text",
    )


def read_assets(spark: SparkSession, path: str) -> DataFrame:
    """Read the asset list from a CSV file with a header. Columns are matched by name, ignoring order and case."""
    assets_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    assets_df = assets_df.toDF(*(name.strip().lower() for name in assets_df.columns))
    return nullify_nonfinite(
        assets_df.select(
            F.col(ASSET).cast("bigint"), F.col(WEIGHT).try_cast("double"), "asset_name"
        )
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank and header lines, and add the parsed ``fields`` and a rejection ``reason``.

    ``reason`` is the first of ``field_count``, ``bad_key``, ``off_grid`` and ``bad_number`` that
    applies, or null for a valid line.
    """
    text = F.btrim("line_text", F.lit(PADDING))
    patterns = [TS_PATTERN, ASSET_PATTERN, *[NUMBER_PATTERN] * len(VALUES)]
    padded_patterns = [f"[{PADDING}]*+{pattern}[{PADDING}]*+" for pattern in patterns]
    is_minute_aligned = (
        F.btrim(F.substring_index("line_text", ",", 1), F.lit(PADDING)).try_cast(
            "bigint"
        )
        % MINUTE
        == 0
    )
    # Valid lines need a single regex match. Only invalid lines go through the remaining checks.
    reason = (
        F.when(
            text.rlike(rf"\A{','.join(padded_patterns)}\z") & is_minute_aligned, None
        )
        .when(F.size("fields") != len(FIELDS), "field_count")
        .when(~text.rlike(rf"\A{','.join(padded_patterns[:2])},"), "bad_key")
        .when(~is_minute_aligned, "off_grid")
        .otherwise("bad_number")
    )
    data_lines_df = lines_df.filter((text != "") & ~text.startswith(HEADER_START))
    return data_lines_df.withColumn(
        "fields", F.split(text, ",", len(FIELDS) + 1)
    ).withColumn("reason", reason)


def get_latest_bars(validated_df: DataFrame) -> DataFrame:
    """Return one cleaned bar per key from the valid line with the highest ``line_id``, including that ``line_id``."""
    valid_df = validated_df.filter(F.isnull("reason")).select(
        "line_id",
        *(_get_field(name).try_cast("bigint").alias(name) for name in KEY),
        *(_get_field(name).try_cast("double").alias(name) for name in VALUES),
    )
    latest_values = (finite(F.max_by(name, "line_id")).alias(name) for name in VALUES)
    return valid_df.groupBy(*KEY).agg(*latest_values, F.max("line_id").alias("line_id"))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that are invalid or ``superseded`` by a later line."""
    # Join on the unique line id instead of the bar key to avoid skew from frequently resent bars.
    rejected_df = validated_df.join(
        get_latest_bars(validated_df).select("line_id"), "line_id", "left_anti"
    )
    return rejected_df.select(
        *LINE_COLUMNS, F.coalesce("reason", F.lit("superseded")).alias("reason")
    )


class StagingArea:
    """A folder with the staged ``bars`` of one CSV delivery and a ``quarantine`` table of its rejected lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.bars = Table(spark, f"{folder}/bars")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def stage(self, source: DataFrame | str, force: bool = False) -> DataFrame:
        """Stage and return the bars from a DataFrame of lines or a CSV folder, reusing staged bars unless forced.

        The bars are committed last, so staged bars always have a quarantine table.
        """
        if self.bars.exists() and not force:
            return self.bars.read()
        lines_df = (
            source if isinstance(source, DataFrame) else read_lines(self.spark, source)
        )
        self.write_quarantine(lines_df)
        return self.bars.write(
            get_latest_bars(validate_lines(lines_df)).drop("line_id"),
            period_days=STAGED_PERIOD_DAYS,
        )

    def write_quarantine(self, lines_df: DataFrame) -> DataFrame:
        """Overwrite the quarantine table with the rejected lines of ``lines_df`` and return it."""
        return self.quarantine.write(get_rejected_lines(validate_lines(lines_df)))


def _get_field(name: str) -> Column:
    return F.btrim(F.get("fields", FIELDS.index(name)), F.lit(PADDING))
