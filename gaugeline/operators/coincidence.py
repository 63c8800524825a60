"""Link sensors that share two or more alarm timestamps, without generating every sensor pair per timestamp.

First, each sensor is compared with the `lead` of each of its timestamps, which is the highest-degree sensor there.
This takes one row per alarm and resolves machine-level and plant-wide events, whose sensors repeatedly share a lead.

The remainder is searched exactly. Two sensors that share two timestamps form a 4-cycle in the bipartite graph of
sensors and timestamps, and each cycle is found only from its highest-degree vertex (Chiba and Nishizeki, 1985). This
avoids pairing all the sensors of a hot timestamp, or all the timestamps of a sensor that is always critical.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gaugeline.operators.joins import join_salted_lookup
from gaugeline.storage.scratch import materialize

# Target number of paths that a single task generates through one sensor or timestamp.
PATHS_PER_TASK = 1_000_000


def build_cooccurrence_edges(alarms: DataFrame) -> DataFrame:
    """Build edges (`node`, `other`) with the same connected components as the full sensor co-occurrence graph.

    `alarms` must contain distinct (`sensor`, `moment`) rows.
    """
    row_count = count("*").alias("rows")
    sensor_stats = alarms.groupBy("sensor").agg(
        row_count, count("*").alias("sensor_load")
    )
    alarms = _join_group_stats(alarms, sensor_stats.filter("rows > 1"), ["sensor"])
    moment_stats = alarms.groupBy("moment").agg(
        row_count, F.max(struct("sensor_load", "sensor"))["sensor"].alias("lead")
    )
    alarms = _join_group_stats(alarms, moment_stats.filter("rows > 1"), ["moment"])

    is_resolved = (count("*") > 1) | (col("sensor") == col("lead"))
    lead_pairs = materialize(
        alarms.groupBy("sensor", "lead").agg(row_count, is_resolved.alias("is_settled"))
    )
    alarms = _join_group_stats(alarms, lead_pairs, ["sensor", "lead"])
    # Resolved sensors are already connected through the timestamp's lead, so only the others count towards its load.
    unresolved_count = count_if(~col("is_settled")).alias("moment_load")
    moment_stats = alarms.groupBy("moment").agg(
        row_count, unresolved_count, count("*").alias("moment_size")
    )
    remaining = _join_group_stats(
        alarms, moment_stats.filter("moment_load > 0"), ["moment"]
    )
    remaining = remaining.withColumn("sensor_size", col("sensor_load"))
    return _find_four_cycle_edges(remaining).union(
        lead_pairs.filter("is_settled").select("sensor", "lead")
    )


def _join_group_stats(
    alarms: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join alarms to their group's statistics and materialize the result."""
    return materialize(
        join_salted_lookup(alarms, group_stats, keys, "rows").drop("rows")
    )


def _find_four_cycle_edges(alarms: DataFrame) -> DataFrame:
    """Return edges connecting the sensors of every 4-cycle not already resolved through a lead."""
    hops = _steps(alarms, "sensor", via="moment")
    partner_flags = when(col("is_settled"), lit([False])).otherwise(lit([False, True]))
    sensor_paths = _find_two_hop_paths(
        hops.withColumn("is_settled", explode(partner_flags)),
        hops,
        ["middle", "is_settled"],
    )
    direct_edges = _find_multi_path_endpoints(sensor_paths).select(
        col("start").alias("node"), col("end").alias("other")
    )

    # All sensors sharing the same two timestamps are linked, so a star around the minimum ID is enough to connect them.
    hops = _steps(alarms, "moment", via="sensor")
    moment_paths = materialize(_find_two_hop_paths(hops, hops, ["middle"]))
    star_edges = join_salted_lookup(
        moment_paths,
        _find_multi_path_endpoints(moment_paths),
        ["start", "end"],
        "paths",
    )
    return direct_edges.union(star_edges.select("middle", "least_middle"))


def _steps(alarms: DataFrame, side: str, via: str) -> DataFrame:
    """Convert each alarm to a hop from a `corner` vertex, which sorts by load, to a `middle` vertex on the other side."""
    endpoint = struct(col(f"{side}_load").alias("load"), col(side).alias("name"))
    middle = col(via).alias("middle")
    middle_load = col(f"{via}_load").alias("middle_load")
    num_salts = ceil(
        sqrt(col(f"{via}_size") / PATHS_PER_TASK * col(f"{via}_load"))
    ).alias("salts")
    return alarms.select(
        endpoint.alias("corner"), middle, middle_load, num_salts, "is_settled"
    )


def _find_two_hop_paths(
    first: DataFrame, second: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Find two-hop paths (`start`, `middle`, `end`) in which no vertex has a higher load than the start.

    To handle skew, each middle vertex is salted over a `salts` by `salts` grid. First hops are replicated across one
    row and second hops across one column, so each pair joins in exactly one cell.
    """

    def add_grid_salts(hops: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        salted = hops.withColumn(hash_col, pmod(xxhash64("corner"), col("salts")))
        return salted.withColumn(
            explode_col, explode(sequence(lit(0), col("salts") - 1))
        )

    eligible_hops = first.filter(col("corner.load") >= col("middle_load"))
    return (
        add_grid_salts(eligible_hops, "row", explode_col="column")
        .alias("first")
        .join(
            add_grid_salts(second, "column", explode_col="row").alias("second"),
            [*join_keys, "row", "column"],
        )
        .filter(col("second.corner") < col("first.corner"))
        .select(
            col("first.corner.name").alias("start"),
            "middle",
            col("second.corner.name").alias("end"),
        )
    )


def _find_multi_path_endpoints(paths: DataFrame) -> DataFrame:
    """Return the (`start`, `end`) pairs connected by more than one path."""
    path_counts = paths.groupBy("start", "end").agg(
        count("*").alias("paths"), F.min("middle").alias("least_middle")
    )
    return path_counts.filter(col("paths") > 1)
