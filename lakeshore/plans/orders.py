"""Jobs over order lines and parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.arith import line_total
from lakeshore.operators import allocation, matching, sequences
from lakeshore.tables import read_table

CAPACITY = 100


def priced_line_total(spark: SparkSession, root: str) -> DataFrame:
    """Each order line priced from its part; a missing quantity counts as zero."""
    li = read_table(spark, root, "lineitem")
    part = read_table(spark, root, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_retailprice").alias("unit_price"))
    out = li.join(part, "l_partkey", "left")
    return out.select("l_orderkey", "l_linenumber", "l_partkey", "unit_price", line_total("unit_price", "l_quantity").alias("line_total"))


def aligned_dot_product(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the sum of quantity times extended price on the same line."""
    return sequences.dot_product(read_table(spark, root, "lineitem"), ["l_orderkey"], "l_quantity", "l_extendedprice")


def rank_matched_product(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the largest sum of products pairing quantities with prices one-to-one."""
    li = read_table(spark, root, "lineitem")
    return matching.rank_match(li, ["l_orderkey"], "l_quantity", "l_extendedprice", "best")


def allocate_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, fill 100 size units with the parts of highest price per unit."""
    part = read_table(spark, root, "part")
    out = allocation.allocate_budget(part, ["p_brand"], "p_partkey", "p_retailprice", "p_size", CAPACITY)
    return out.select("p_brand", "p_partkey", "taken_weight", "taken_value")


def admit_to_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, admit parts in key order while their size still fits in 100."""
    part = read_table(spark, root, "part")
    out = allocation.admit_to_capacity(part, ["p_brand"], "p_partkey", "p_size", CAPACITY, value="p_retailprice")
    return out.select("p_brand", "p_partkey", "admitted", "used")


# DuckDB SQL stating the expected result of each job.
PRICED_LINE_TOTAL_SQL = """
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, p.p_retailprice AS unit_price,
       p.p_retailprice * coalesce(l.l_quantity, 0) AS line_total
FROM lineitem l LEFT JOIN part p ON p.p_partkey = l.l_partkey
"""

ALIGNED_DOT_PRODUCT_SQL = """
SELECT l_orderkey, sum(l_quantity * l_extendedprice) AS dot FROM lineitem GROUP BY 1
"""

RANK_MATCHED_PRODUCT_SQL = """
WITH r AS (SELECT l_orderkey, l_quantity AS q, l_extendedprice AS p FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL),
a AS (SELECT l_orderkey, q, row_number() OVER (PARTITION BY l_orderkey ORDER BY q) AS k FROM r),
b AS (SELECT l_orderkey, p, row_number() OVER (PARTITION BY l_orderkey ORDER BY p) AS k FROM r)
SELECT a.l_orderkey, greatest(sum(a.q * b.p), 0) AS best FROM a JOIN b USING (l_orderkey, k) GROUP BY 1
"""

ALLOCATE_BUDGET_SQL = """
WITH e AS (SELECT * FROM part WHERE p_brand IS NOT NULL AND p_retailprice IS NOT NULL AND p_size IS NOT NULL AND p_size > 0),
o AS (SELECT p_brand, p_partkey, p_size, p_retailprice,
             coalesce(sum(p_size) OVER (PARTITION BY p_brand ORDER BY p_retailprice / p_size DESC, p_partkey
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM e)
SELECT p_brand, p_partkey, least(p_size, greatest(0, 100 - before))::DOUBLE AS taken_weight,
       p_retailprice * least(p_size, greatest(0, 100 - before)) / p_size AS taken_value
FROM o
"""

ADMIT_TO_CAPACITY_SQL = """
WITH RECURSIVE e AS (
  SELECT p_brand, p_partkey, p_size, row_number() OVER (PARTITION BY p_brand ORDER BY p_partkey) AS k
  FROM part WHERE p_brand IS NOT NULL AND p_retailprice IS NOT NULL AND p_size IS NOT NULL AND p_size > 0
), s AS (
  SELECT p_brand, p_partkey, k, p_size <= 100 AS admitted, CASE WHEN p_size <= 100 THEN p_size ELSE 0 END::BIGINT AS used
  FROM e WHERE k = 1
  UNION ALL
  SELECT e.p_brand, e.p_partkey, e.k, e.p_size <= 100 - s.used,
         (s.used + CASE WHEN e.p_size <= 100 - s.used THEN e.p_size ELSE 0 END)::BIGINT
  FROM s JOIN e ON e.p_brand = s.p_brand AND e.k = s.k + 1
)
SELECT p_brand, p_partkey, admitted, used FROM s
"""
