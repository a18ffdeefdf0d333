"""Graph analysis of the scheduled network: connected components, reachability and centrality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    last,
    lead,
    least,
    lit,
    when,
)

from timepoint.functions.clock import HOUR
from timepoint.operators.graph import connected_components, page_rank
from timepoint.operators.ranking import with_rank
from timepoint.schemas import STOP_KEY, TRIP_KEY
from timepoint.workspace import materialize, materialize_and_count, release

STOPS_PER_HUB = 100

_RIDE_KEY = [*TRIP_KEY, "leg"]


def find_stop_components(stop_times: DataFrame) -> DataFrame:
    """Return each served stop's connected ``component`` (labelled by minimum stop ID) and the component size."""
    served = stop_times.filter("trip_id IS NOT NULL AND stop_id IS NOT NULL")
    served = served.selectExpr(*TRIP_KEY, "stop_id AS node")
    # Linking a trip's stops to one representative gives the same components as linking all pairs.
    edges = served.join(
        served.groupBy(TRIP_KEY).agg(F.min("node").alias("other")), TRIP_KEY
    )
    members = (
        served.select("agency", "node")
        .distinct()
        .join(connected_components(edges, ["agency"]), ["agency", "node"], "left")
        .selectExpr(
            "agency", "node AS stop_id", "coalesce(component, node) AS component"
        )
    )
    sizes = members.groupBy("agency", "component").agg(
        count("*").alias("component_stops")
    )
    return members.join(sizes, ["agency", "component"]).select(
        *members.columns, "component_stops"
    )


def flag_hub_stops(calls: DataFrame) -> DataFrame:
    """Return all stops in ``calls``, with ``hub`` flagging each agency's top 1% (rounded up) by trip count."""
    stops = materialize(
        calls.groupBy(STOP_KEY).agg(count_distinct("trip_id").alias("trips"))
    )
    hub_counts = stops.groupBy("agency").agg(
        ceil(count("*") / STOPS_PER_HUB).alias("hubs")
    )
    ranked = with_rank(stops, ["agency"], "trips", "stop_id")
    return ranked.join(hub_counts, "agency").selectExpr(
        *STOP_KEY, "rank <= hubs AS hub"
    )


def compute_min_rides(calls: DataFrame) -> DataFrame:
    """Compute the minimum number of ``rides`` from any hub to each stop, or null if unreachable."""
    stop_costs = _search_from_hubs(
        calls.select(*TRIP_KEY, "stop_id", "stop_sequence", lit(0).alias("leg")),
        start=0,
        can_board=lit(True),
        on_alighting=col("boarding_cost") + 1,
    )
    return stop_costs.withColumnRenamed("cost", "rides")


def compute_earliest_arrivals(
    calls: DataFrame, departure_s: int = 7 * HOUR
) -> DataFrame:
    """Compute the earliest scheduled arrival at each stop, starting from any hub at ``departure_s``.

    Assumes zero transfer time. Trips are split into legs wherever their scheduled times decrease,
    since a ride cannot continue through such a point.
    """
    trip_window = Window.partitionBy(TRIP_KEY).orderBy("stop_sequence")
    arrival_s = col("arrival_seconds")
    time_decreases = arrival_s < last(arrival_s, True).over(
        trip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    legs = calls.withColumn("backwards", time_decreases).select(
        *TRIP_KEY,
        "stop_id",
        "stop_sequence",
        arrival_s,
        count_if("backwards").over(trip_window).alias("leg")
    )
    stop_costs = _search_from_hubs(
        legs,
        start=departure_s,
        can_board=arrival_s >= col("cost"),
        on_alighting=arrival_s,
    )
    return stop_costs.withColumnRenamed("cost", "earliest_seconds")


def compute_stop_importance(
    calls: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each stop's PageRank within its agency, with edges weighted by trip count."""
    next_stop = lead("stop_id").over(
        Window.partitionBy(TRIP_KEY).orderBy("stop_sequence")
    )
    edges = materialize(
        calls.select("agency", col("stop_id").alias("node"), next_stop.alias("other"))
        .groupBy("agency", "node", "other")
        .agg(count("*").alias("weight"))
    )
    stops = edges.select("agency", "node").distinct()
    scores = page_rank(
        stops, edges.filter("node <> other"), ["agency"], iterations, damping
    )
    return scores.withColumnRenamed("node", "stop_id")


def _search_from_hubs(
    calls: DataFrame, start: int, can_board: Column, on_alighting: Column
) -> DataFrame:
    """Compute each stop's minimum ``cost`` from any hub, adding one ride per iteration until convergence.

    Each iteration boards each leg at its first boardable call in the frontier (the stops that just improved)
    and relaxes all later calls. This is linear in the number of calls; a graph of rides would be quadratic.
    """
    calls = materialize(calls)
    improved = col("improved")
    best_costs = flag_hub_stops(calls).select(
        *STOP_KEY, when(col("hub"), start).alias("cost"), col("hub").alias("improved")
    )
    previous_costs = best_costs
    while True:
        best_costs, frontier_size = materialize_and_count(best_costs, improved)
        release(previous_costs)
        previous_costs = best_costs
        if not frontier_size:
            return best_costs.drop("improved")
        boardings = (
            calls.join(best_costs.filter(improved), STOP_KEY)
            .filter(can_board)
            .groupBy(_RIDE_KEY)
            .agg(
                F.min("stop_sequence").alias("boarded_at"),
                F.min("cost").alias("boarding_cost"),
            )
        )
        candidate_costs = (
            calls.join(boardings, _RIDE_KEY)
            .filter("stop_sequence > boarded_at")
            .select(*STOP_KEY, on_alighting.alias("offer"))
        )
        best_costs = (
            best_costs.unionByName(candidate_costs, allowMissingColumns=True)
            .groupBy(STOP_KEY)
            .agg(
                F.min(least("cost", "offer")).alias("cost"),
                F.min("cost").alias("before"),
            )
            .selectExpr(*STOP_KEY, "cost", "cost IS DISTINCT FROM before AS improved")
        )
