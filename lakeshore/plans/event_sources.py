"""One event table for backend activity and export events.

Each run writes the whole table anew, in a folder ``run=<id>`` partitioned by event day,
and then adds its id to ``_runs``.  Readers take the newest run listed there, so they never
see half a table or events of two runs, and a run that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.jsontext import json_kind, json_object
from lakeshore.functions.timefmt import strict_instant, utc_date
from lakeshore.plans.activity import clean_events
from lakeshore.plans.export import dedup_latest
from lakeshore.sources.sinks import write_partitioned
from lakeshore.tables import read_table
from lakeshore.workspace import new_folder

RUNS = "_runs"
EVENT_SCHEMA = "source string, insert_id string, event_time timestamp, action string, user string, org string, course string"


def _text(value: Column) -> Column:
    """A JSON value if it is text, else null."""
    return F.when(json_kind(value) == "string", F.try_variant_get(value, "$", "string"))


def _action(name: Column) -> Column:
    return F.lower(F.trim(name))


def activity_side(lines: DataFrame) -> DataFrame:
    """The distinct events of landed activity lines (file_key, line) in the common columns."""
    return clean_events(lines).select(
        F.lit("activity").alias("source"), F.lit(None).cast("string").alias("insert_id"), "event_time",
        F.col("verb").alias("action"), "user", "org", "course",
    )


def export_side(lines: DataFrame) -> DataFrame:
    """The latest copy of each export event in the common columns, once for each of its courses.

    A member of another JSON type than text counts as missing.
    """
    members = T.StructType().add("event_time", "variant").add("event_type", "variant").add("user_id", "variant")
    org = json_object("line", T.StructType().add("user_properties", T.StructType().add("org", "variant")))["user_properties"]["org"]
    groups = json_object("line", T.StructType().add("groups", T.StructType().add("course", T.ArrayType(T.VariantType()))))
    found = json_object("line", members)
    texts = {
        "_time": _text(found["event_time"]), "_action": _text(found["event_type"]), "_user": _text(found["user_id"]),
        "_org": _text(org), "_courses": F.array_distinct(F.array_compact(F.transform(groups["groups"]["course"], _text))),
    }
    events = dedup_latest(lines.withColumns(texts), keep=list(texts))
    return events.select(
        F.lit("export").alias("source"), "insert_id", strict_instant("_time").alias("event_time"), _action(F.col("_action")).alias("action"),
        F.col("_user").alias("user"), F.col("_org").alias("org"), F.explode_outer("_courses").alias("course"),
    )


def write_merged_events(activity_lines: DataFrame, export_lines: DataFrame, path: str) -> DataFrame:
    """Write the events of both sources as the new state of the table at ``path``, and return it."""
    spark, run = activity_lines.sparkSession, uuid.uuid4().hex
    events = activity_side(activity_lines).unionByName(export_side(export_lines)).withColumn("day", utc_date("event_time"))
    write_partitioned(events.hint("rebalance", "day"), f"{path}/run={run}", ["day"])
    done = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
    done.coalesce(1).write.mode("append").parquet(f"{path}/{RUNS}")
    return read_merged_events(spark, path)


def read_merged_events(spark: SparkSession, path: str) -> DataFrame:
    """The merged events that the newest finished run wrote, with their event ``day``."""
    newest = spark.read.parquet(f"{path}/{RUNS}").agg(F.max_by("run", F.struct("finished_at", "run"))).first()[0]
    return spark.read.schema(f"{EVENT_SCHEMA}, day date").parquet(f"{path}/run={newest}")


def merge_event_sources(spark: SparkSession, root: str) -> DataFrame:
    """Activity and export events in one table, so that one report can cover both."""
    tables = [read_table(spark, root, name) for name in ("activity_lines", "export_lines")]
    return write_merged_events(*tables, new_folder(spark, "merged-events")).drop("day")
