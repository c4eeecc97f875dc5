"""Setting aside activity lines that cannot become valid events.

Works on a line table ``(file_key, line_no, line)``: each non-empty line is
judged alone.  Bad lines keep their text and get a reason; clean lines are
parsed and loaded into the lake, bad ones into their own table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.jsontext import is_filled, is_json_object, json_kind, json_object
from lakeshore.plans.activity import load_lines
from lakeshore.schemas import PARTITION_COLUMNS
from lakeshore.sources.sinks import write_partitioned
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage, new_folder

# Plausible event times: 2000-01-01 (inclusive) to 2100-01-01 (exclusive), in epoch milliseconds.
MIN_EVENT_MILLIS = 946684800000
END_EVENT_MILLIS = 4102444800000


def line_problem(line_col: str = "line", millis_col: str = "_millis") -> F.Column:
    """'not_json', 'no_time', 'bad_time', or null for a clean line.

    ``millis_col`` holds the line's event_time, null unless it is a 64-bit integer.  Most
    lines are clean by it, so it is tested first: only other lines are parsed again.
    """
    millis = F.col(millis_col)
    # An integer of more than 64 bits is a time too, though a bad one.
    kind = json_kind(json_object(line_col, T.StructType().add("event_time", "variant"))["event_time"])
    digits = json_object(line_col, T.StructType().add("event_time", "string"))["event_time"].rlike("^-?[0-9]+$")
    return (
        F.when((millis >= MIN_EVENT_MILLIS) & (millis < END_EVENT_MILLIS), None)
        .when(~is_json_object(line_col), F.lit("not_json"))
        .when(millis.isNotNull() | (digits & kind.isin("bigint", "double")), F.lit("bad_time"))
        .otherwise(F.lit("no_time"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """The lines that aren't blank, with the reason why each can't be loaded (null for a clean line)."""
    # A column of its own, as Spark would parse the line anew at each mention of the expression.
    millis = json_object("line", T.StructType().add("event_time", "long"))["event_time"]
    timed = lines.where(is_filled("line")).withColumn("_millis", millis)
    return timed.withColumn("reason", line_problem()).drop("_millis")


def load_with_quarantine(
    lines: DataFrame, lake_path: str, quarantine_path: str, clock: dt.datetime
) -> DataFrame:
    """Write bad lines to the quarantine table and only clean lines to the lake.

    Each line is classified once into a staged table in the checkpoint
    folder; both outputs are then split from it.  Returns the quarantine table.
    """
    spark = lines.sparkSession
    judged = cut_lineage(classify_lines(lines))
    judged.where(F.col("reason").isNotNull()).select("file_key", "line_no", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    clean = judged.where(F.col("reason").isNull())
    events = load_lines(clean.select("file_key", "line"), clock)
    write_partitioned(events, lake_path, PARTITION_COLUMNS, codec="gzip")
    return spark.read.parquet(quarantine_path)


def malformed_line_quarantine(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Quarantine the bad lines of ``activity_lines`` and load the clean ones."""
    work = work or new_folder(spark, "quarantine")
    clock = dt.datetime.now(dt.timezone.utc)
    return load_with_quarantine(read_table(spark, root, "activity_lines"), f"{work}/lake", f"{work}/quarantine", clock)


MALFORMED_LINE_QUARANTINE_SQL = """
WITH j AS (
  SELECT file_key, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
  FROM activity_lines WHERE line <> ''
), r AS (
  SELECT file_key, line_no, line,
         CASE WHEN NOT is_obj THEN 'not_json'
              WHEN coalesce(json_type(line, '$.event_time'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'no_time'
              WHEN (line->>'$.event_time')::HUGEINT < 946684800000 OR (line->>'$.event_time')::HUGEINT >= 4102444800000 THEN 'bad_time'
         END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
