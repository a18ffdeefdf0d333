"""Alerts for vehicles that have stopped moving."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, when

from timepoint.functions.clock import date_of
from timepoint.functions.geo import is_valid_position
from timepoint.operators.ranking import first_per_key
from timepoint.plans.pings import deduplicate_pings, get_identified_pings
from timepoint.plans.stays import ANCHOR_COLUMNS, StayRules, extend_stays
from timepoint.schemas import VEHICLE_KEY
from timepoint.streaming.runner import BatchJournal, LogStreamJob, MergeOnReadTable
from timepoint.workspace import materialize

STALLS_SCHEMA = {
    "agency": "string",
    "vehicle_id": "string",
    "stalled_from": "bigint",
    "stalled_to": "bigint",
    "lat": "double",
    "lon": "double",
    "trip_id": "string",
    "pings": "bigint",
}


@dataclass(frozen=True, kw_only=True)
class StallAlertStream(LogStreamJob):
    """Writes one alert per stay lasting at least ``alert_after_s`` and updates it as the stay continues."""

    rules: StayRules = StayRules()
    alert_after_s: int = 300

    @property
    def alerts(self) -> MergeOnReadTable:
        """The alerts table, partitioned by the UTC start date of the stay."""
        schema = {**STALLS_SCHEMA, "utc_date": "date"}
        key_cols = [*VEHICLE_KEY, "stalled_from"]
        return self.versioned_table(self.output, schema, key_cols, ["utc_date"])

    @property
    def open_stays(self) -> MergeOnReadTable:
        """The state table holding each vehicle's latest stay, regardless of duration."""
        return self.versioned_table(
            self.state_path("open_stays"), STALLS_SCHEMA, VEHICLE_KEY, ["agency"]
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("utc_date", "version")

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        stays = journal.stamp(journal.record(batch_df, self._long_and_newest_stays))
        alerts = stays.filter(self._is_long()).withColumn(
            "utc_date", date_of(col("stalled_from"))
        )
        self.alerts.add(alerts, journal)
        self.open_stays.add(
            first_per_key(stays, VEHICLE_KEY, [desc("stalled_from")]), journal
        )

    def _long_and_newest_stays(self, messages: DataFrame) -> DataFrame:
        pings = get_identified_pings(messages, self.agencies, ANCHOR_COLUMNS)
        unique_pings = materialize(deduplicate_pings(pings.filter(is_valid_position())))
        stays = extend_stays(
            self.open_stays.read_matching(unique_pings.select(VEHICLE_KEY)),
            unique_pings,
            self.rules,
        )
        flagged = stays.withColumn("alert", when(self._is_long(), col("stalled_from")))
        return first_per_key(
            flagged, [*VEHICLE_KEY, "alert"], [desc("stalled_from")]
        ).drop("alert")

    def _is_long(self) -> Column:
        return expr("stalled_to - stalled_from") >= self.alert_after_s
