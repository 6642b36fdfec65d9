"""Sort-merge range join that matches keys to their prefixes, using only built-in functions.

In sorted order, keys sharing a prefix form an interval, and any two such intervals are nested or disjoint. A sweep
over the keys and interval endpoints therefore only needs a stack: push at each start, pop at each end. The running
sum of pushes and pops is the stack depth, and level d holds the most recent start that reached depth d.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.ranges import even_splitters

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_UPPER_BOUND_SUFFIX = b"\xff"


def with_prefix_stack(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace `key` in `probes` with `stack`, an array of each matching prefix's `entry`, shortest prefix first.

    `prefixes` must have one row per `key`, and keys must be non-null strings. The sort order is split into sampled
    ranges that are swept in parallel, with each interval replicated to every range it overlaps. Probes sharing a
    key are distributed across ranges by their other columns. Neither side is broadcast, so both may be large.
    """
    key = F.col("key")
    other_columns = [name for name in probes.columns if name != "key"]
    points = probes.select(
        *other_columns,
        _sort_key(key, F.shiftrightunsigned(F.xxhash64(*other_columns), 1)).alias(
            "place"
        ),
    )
    start = _sort_key(key, F.lit(-1))
    end = _sort_key(F.concat(key, F.lit(_UPPER_BOUND_SUFFIX).cast("string")), F.lit(-1))
    boundaries = even_splitters(
        points.select("place").union(prefixes.select(start)), "place"
    )

    range_id = F.explode(
        F.sequence(boundaries.range_of(start), boundaries.range_of(end))
    )
    endpoints = prefixes.select(
        "entry", start.alias("start"), end.alias("end"), range_id.alias("range")
    ).selectExpr("entry", "range", "stack(2, start, 1, end, -1) AS (place, step)")
    window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(window).cast("int").alias("depth")
    max_depth = endpoints.select(depth).select(F.max("depth")).first()[0] or 1

    points = boundaries.with_range(points, "place").withColumn("step", F.lit(0))
    events = points.unionByName(endpoints, allowMissingColumns=True).select("*", depth)
    pushes = (
        F.expr(f"if(step = 1 AND depth = {level}, entry, NULL)")
        for level in range(1, max_depth + 1)
    )
    levels = F.array(*(F.last(push, ignorenulls=True).over(window) for push in pushes))
    return (
        events.withColumn("stack", F.slice(levels, 1, F.col("depth")))
        .filter("step = 0")
        .select(*other_columns, "stack")
    )


def _sort_key(key: Column, tiebreaker: Column) -> Column:
    return F.struct(key.alias("key"), tiebreaker.cast("long").alias("tie"))
