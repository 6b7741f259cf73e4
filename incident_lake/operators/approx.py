"""Approximate summaries for dashboards over very large archives.

Each uses a mergeable sketch that Spark combines map-side: HyperLogLog for
distinct counts and the Greenwald-Khanna-style quantile summary of
``percentile_approx``.  Heavy hitters are counted exactly with a partial
aggregate, which is as cheap as a sketch here because ORIs are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The distinct-count sketch has 2 ** DISTINCT_BITS registers: a relative error of about 0.8%, less for small counts.
DISTINCT_BITS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_incidents(std_administrative: DataFrame) -> DataFrame:
    """Approximate distinct (ori, incident_no) per file year and state code; NULL parts count as values."""
    key = F.xxhash64(F.struct("ori", "incident_no"))
    return (std_administrative.groupBy("nibrs_year", "state_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, DISTINCT_BITS)).cast("double").alias("approx_incidents")))


def approx_victim_age_quantiles(std_victim: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of two-digit victim ages 01-98 per file year."""
    ages = (std_victim.where(F.col("victim_age").rlike(r"\A(0[1-9]|[1-8][0-9]|9[0-8])\z"))
            .select("nibrs_year", F.col("victim_age").cast("int").alias("age")))
    q = F.percentile_approx("age", [0.5, 0.9], QUANTILE_ACCURACY)
    return (ages.groupBy("nibrs_year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("nibrs_year", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def approx_top_agencies(routed_lines: DataFrame, min_share: float = 0.05) -> DataFrame:
    """ORIs holding at least ``min_share`` of all routed lines, with their share."""
    per_ori = (routed_lines.select(F.trim(F.substring("line", 5, 9)).alias("ori"))
               .groupBy("ori").agg(F.count(F.lit(1)).alias("_lines")))
    total = F.sum("_lines").over(Window.partitionBy())
    return (per_ori.select("ori", (F.col("_lines") / total).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))
