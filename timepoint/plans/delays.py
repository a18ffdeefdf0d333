"""Arrival delays for each vehicle at each stop.

A *fact* compares one observed arrival with the schedule. Hourly runs can record the same
arrival more than once; *arrivals* are the deduplicated facts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from timepoint.functions import clock
from timepoint.operators.partitioning import (
    PartitionedRows,
    repartition_for_sort,
    prepare_skew_join_lookup,
)
from timepoint.operators.ranking import first_per_key
from timepoint.operators.sequences import with_previous
from timepoint.plans.pings import STOPPED_STATUSES, decode_pings, is_stopped
from timepoint.schemas import (
    ARRIVAL_KEY,
    CALL_KEY,
    FACTS,
    MESSAGE_KEY,
    REPORT_KEY,
    TRIP_KEY,
    VEHICLE_KEY,
)
from timepoint.sources.messages import may_contain

# Keep the earliest record of each arrival. The other columns are deterministic tiebreakers.
PING_DEDUP_ORDER = ["timestamp", "vehicle_id", "route_id", "direction_id"]
TIME_STRING_COLUMNS = ["arrival_time", "timestamp_ts"]
FACT_DEDUP_ORDER = [*PING_DEDUP_ORDER, "delay_seconds", *TIME_STRING_COLUMNS]


def get_stopped_pings(messages: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return timestamped pings from vehicles stopped at a stop, with their local ``day``."""
    columns = [
        "trip_id",
        "stop_id",
        "current_stop_sequence",
        "current_status",
        *PING_DEDUP_ORDER,
    ]
    return (
        decode_pings(
            messages.filter(may_contain("current_status", STOPPED_STATUSES)),
            agencies,
            columns,
        )
        .filter(is_stopped() & isnotnull("timestamp"))
        .withColumnRenamed("current_stop_sequence", "stop_sequence")
        .withColumn("day", clock.local_date(col("timestamp"), col("timezone")))
    )


def get_first_arrivals(stopped_pings: DataFrame) -> DataFrame:
    """Return the earliest stopped ping for each arrival."""
    return first_per_key(stopped_pings, ARRIVAL_KEY, PING_DEDUP_ORDER)


def parse_scheduled_times(stop_times: DataFrame) -> DataFrame:
    """Parse arrival times into ``scheduled`` seconds of the day (null if malformed), dropping blank times."""
    arrival_time = col("arrival_time")
    scheduled = clock.schedule_seconds(arrival_time) % clock.DAY
    return stop_times.filter(~clock.is_blank(arrival_time)).select(
        *CALL_KEY, scheduled.alias("scheduled")
    )


def build_delay_facts(
    messages: DataFrame,
    agencies: DataFrame,
    stop_times: DataFrame,
    one_per_arrival: bool = True,
) -> DataFrame:
    """Build delay facts by applying ``compute_arrival_delays`` to the first arrivals in ``messages``."""
    return compute_arrival_delays(
        get_first_arrivals(get_stopped_pings(messages, agencies)),
        stop_times,
        one_per_arrival,
    )


def compute_arrival_delays(
    arrivals: DataFrame, stop_times: DataFrame, one_per_arrival: bool = True
) -> DataFrame:
    """Join first arrivals to the schedule and compute their delays (positive means late).

    Unscheduled arrivals are dropped, and malformed times produce a null delay. If the schedule has
    duplicate calls, ``one_per_arrival`` uses the minimum time; otherwise each row produces a fact.
    """
    schedule = parse_scheduled_times(stop_times)
    if one_per_arrival:
        schedule = schedule.groupBy(CALL_KEY).agg(F.min("scheduled").alias("scheduled"))
    observed_at = col("timestamp")
    timezone = col("timezone")
    scheduled = col("scheduled")
    return (
        arrivals.join(schedule, CALL_KEY)
        .withColumns(
            {
                "timestamp_ts": clock.format_datetime(
                    clock.epoch_to_local_seconds(observed_at, timezone)
                ),
                "arrival_time": clock.time_text(scheduled),
                "delay_seconds": clock.arrival_delay(
                    observed_at, col("day"), scheduled, timezone
                ),
            }
        )
        .selectExpr(*FACTS)
    )


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    """Return facts with a non-null ``day`` and ``timestamp``."""
    return facts.filter("day IS NOT NULL AND timestamp IS NOT NULL")


def repartition_facts(facts: DataFrame) -> PartitionedRows:
    """Repartition stored facts for deduplication: by trip, or by arrival if a trip is too large for a partition.

    An input file split holds millions of rows, too many to sort in one task.
    """
    return repartition_for_sort(facts, TRIP_KEY, ARRIVAL_KEY)


def deduplicate_arrivals(facts: DataFrame) -> DataFrame:
    """Keep the earliest record for each arrival.

    ``TIME_STRING_COLUMNS`` are only the final tiebreakers, so callers that don't need them can drop them
    first. This halves the shuffle size without affecting any other column.
    """
    order_cols = [name for name in FACT_DEDUP_ORDER if name in facts.columns]
    return first_per_key(filter_dated_facts(facts), ARRIVAL_KEY, order_cols)


def deduplicate_arrivals_with_counts(facts: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_arrivals`` and add ``copies``, each arrival's original record count."""
    nulls_last = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in FACT_DEDUP_ORDER
    )
    return (
        filter_dated_facts(facts)
        .groupBy(ARRIVAL_KEY)
        .agg(expr(f"min(struct({nulls_last})) AS earliest"), count("*").alias("copies"))
        .selectExpr(*ARRIVAL_KEY, "earliest.*", "copies")
        .selectExpr(*FACTS, "copies")
    )


def null_delays(facts: DataFrame) -> DataFrame:
    """Return facts with a null delay, adding the ``reason`` and the null count per agency and day."""
    null_facts = facts.filter("delay_seconds IS NULL")
    daily_counts = prepare_skew_join_lookup(
        null_facts.groupBy("agency", "day")
        .count()
        .toDF("of_agency", "of_day", "day_nulls")
    )
    arrival_time = col("arrival_time")
    reason = (
        when(isnull("timestamp"), "no_timestamp")
        .when(clock.is_blank(arrival_time), "untimed")
        .when(clock.is_malformed(arrival_time), "bad_time")
        .otherwise("unexplained")
    )
    return null_facts.join(
        daily_counts, expr("agency = of_agency AND day <=> of_day")
    ).select(
        *ARRIVAL_KEY, "timestamp", "arrival_time", reason.alias("reason"), "day_nulls"
    )


def find_unmatched_pings(stopped_pings: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return stopped pings with no matching scheduled time, along with the ``reason``.

    The reason identifies the first part of the join key (trip, stop, sequence) missing from the schedule.
    """
    has_time = ~clock.is_blank(col("arrival_time"))
    calls = prepare_skew_join_lookup(
        stop_times.groupBy(CALL_KEY).agg(F.max(has_time).alias("timed"))
    )
    # Force a sort-merge join: schedules compress so well that Spark would otherwise broadcast millions of rows.
    unmatched = stopped_pings.join(
        calls.filter("timed").select(CALL_KEY).hint("merge"), CALL_KEY, "left_anti"
    )
    reason = when(
        expr(" OR ".join(f"{name} IS NULL" for name in CALL_KEY)), "incomplete"
    )
    keys_by_reason = {
        "unknown_trip": TRIP_KEY,
        "stop_not_on_trip": [*TRIP_KEY, "stop_id"],
        "wrong_sequence": CALL_KEY,
    }
    for reason_code, keys in keys_by_reason.items():
        lookup = (
            calls.select(CALL_KEY)
            if keys == CALL_KEY
            else prepare_skew_join_lookup(calls.select(keys).distinct())
        )
        unmatched = unmatched.join(
            lookup.withColumn(f"no_{reason_code}", lit(True)).hint("merge"),
            keys,
            "left",
        )
        reason = reason.when(isnull(f"no_{reason_code}"), reason_code)
    return unmatched.select(
        *MESSAGE_KEY, *ARRIVAL_KEY, reason.otherwise("untimed").alias("reason")
    )


def infer_passed_stop_delays(
    reports: DataFrame,
    stopped_pings: DataFrame,
    calls: DataFrame,
    max_step_s: int = 120,
) -> DataFrame:
    """Interpolate delays for calls that a vehicle passed between two reports and that have no stopped ping.

    Each report identifies the call its vehicle is stopped at or approaching. When the stop sequence advances,
    the passed calls are spaced evenly over the ``window_seconds`` between the two reports.
    """
    progress = reports.filter(
        "trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL"
    ).withColumn(
        "still_ahead",
        col("current_stop_sequence").cast("bigint") + is_stopped().cast("int"),
    )
    report_pairs = with_previous(
        progress, [*VEHICLE_KEY, "trip_id"], ["timestamp"], ["still_ahead"], max_step_s
    )
    report_window = Window.partitionBy(REPORT_KEY)
    interval_s = expr("timestamp - previous.timestamp")
    elapsed_s = (
        interval_s
        * row_number().over(report_window.orderBy("stop_sequence"))
        / (count("*").over(report_window) + 1)
    )
    passed_at = col("timestamp")
    timezone = col("timezone")
    passed_calls = (
        report_pairs.filter("previous.still_ahead < current_stop_sequence")
        .join(calls, TRIP_KEY)
        .filter(
            "stop_sequence >= previous.still_ahead AND stop_sequence < current_stop_sequence"
        )
        .withColumns(
            {
                "window_seconds": interval_s,
                "timestamp": col("previous.timestamp") + floor(elapsed_s),
            }
        )
        .withColumn("day", clock.local_date(passed_at, timezone))
    )
    detail_cols = ["vehicle_id", "timestamp", "window_seconds"]
    delay = clock.arrival_delay(passed_at, col("day"), col("arrival_seconds"), timezone)
    earliest = first_per_key(
        passed_calls, ARRIVAL_KEY, ["timestamp", "vehicle_id", "window_seconds"]
    )
    unobserved = earliest.join(
        stopped_pings.select(ARRIVAL_KEY).distinct(), ARRIVAL_KEY, "left_anti"
    )
    return unobserved.select(*ARRIVAL_KEY, *detail_cols, delay.alias("delay_seconds"))


def estimate_downstream_arrivals(
    facts: DataFrame, calls: DataFrame, as_of: int, lookback_s: int = 900
) -> DataFrame:
    """Estimate arrival times at each active trip's remaining stops by propagating its latest delay.

    A trip is active if it has a fact with a non-null delay in the ``lookback_s`` seconds up to ``as_of``.
    """
    recent_facts = facts.filter(
        isnotnull("delay_seconds") & col("timestamp").between(as_of - lookback_s, as_of)
    )
    latest_first = [desc("timestamp"), desc("stop_sequence"), desc("stop_id")]
    latest_delays = (
        first_per_key(recent_facts, TRIP_KEY, latest_first)
        .join(calls.drop("stop_id"), [*TRIP_KEY, "stop_sequence"])
        .selectExpr(
            *TRIP_KEY,
            "stop_sequence AS anchor_sequence",
            "delay_seconds AS current_delay",
            "timestamp - arrival_seconds AS shift",
        )
    )
    return (
        latest_delays.join(calls, TRIP_KEY)
        .filter("stop_sequence > anchor_sequence AND arrival_seconds IS NOT NULL")
        .selectExpr(
            *TRIP_KEY,
            "stop_sequence",
            "stop_id",
            "anchor_sequence",
            "current_delay",
            "shift + arrival_seconds AS estimated_at",
        )
    )
