"""Finding which identifiers of the export belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.jsontext import json_kind, json_object
from lakeshore.operators.components import connected_components
from lakeshore.tables import read_table


def line_identifiers(line: str = "line") -> F.Column:
    """The identifiers of an export line, each with its kind before it; other values than ids give none."""
    ids = json_object(line, T.StructType().add("analytics_id", "long").add("device_id", "variant").add("user_id", "variant"))

    def text(name: str, kind: str) -> F.Column:
        value = F.try_variant_get(ids[name], "$", "string")
        return F.when((json_kind(ids[name]) == "string") & (value != ""), F.concat(F.lit(f"{kind}:"), value))

    analytics = F.concat(F.lit("analytics:"), ids["analytics_id"].cast("string"))
    return F.array_compact(F.array(analytics, text("device_id", "device"), text("user_id", "user")))


def resolve_identities(lines: DataFrame) -> DataFrame:
    """identifier, person (the least identifier of its group) and the size of the group.

    Each line links its first identifier with its others, so a line gives as many links as
    identifiers, and equal links count once before they are followed.
    """
    ids = lines.select(line_identifiers().alias("ids")).where(F.size("ids") > 0).distinct()
    links = ids.select(F.get("ids", F.lit(0)).alias("first"), F.explode("ids").alias("other"))
    people = connected_components(links, "first", "other").select(F.col("node").alias("identifier"), F.col("component").alias("person"))
    sizes = people.groupBy("person").agg(F.count("*").alias("identifiers"))
    return people.join(sizes, "person").select("identifier", "person", "identifiers")


def resolve_export_identities(spark: SparkSession, root: str) -> DataFrame:
    """Devices, logins and analytics ids of one person, joined through any number of export lines."""
    return resolve_identities(read_table(spark, root, "export_lines"))
