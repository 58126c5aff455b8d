"""Past warnings against what happened at the stop."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.operators.timetable import boarded_vehicles, with_next_vehicle
from seatcast.plans.modelling import training_pair
from seatcast.plans.serving import planned_ride_features, score_requests, training_support
from seatcast.session import stored
from seatcast.sources.tables import Tables

log = logging.getLogger(__name__)


def outcomes_by_level(outcomes: DataFrame, since: str = C.TEMPORAL_CUTOFF) -> DataFrame:
    """Per warning level, for rides planned from ``since`` on: requests, those whose
    vehicle came, and the share of the riders boarding these vehicles that stood."""
    return (outcomes.where(F.col("board_datetime") >= C.cutoff_literal(since)).groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("arrival").alias("with_vehicle"),
                 F.try_divide(F.sum("standing"), F.sum("boarded")).alias("standing_share"))
            .orderBy("risk_level"))


def past_warning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scan request, the warning given and how riders fared on the next vehicle.

    The models know only rides before the temporal cutoff, so warnings for later
    rides are tested on data that they never saw; the log shows these per level.
    """
    t = Tables(spark, data_dir)
    pair = training_pair(spark, data_dir)
    requests = planned_ride_features(t.scan_requests, t.holidays)
    warnings = score_requests(requests, pair.a, pair.b, sized_broadcast(training_support(t.roster)))
    asked = requests.select("request_id", "route_id", "board_stop_id", "board_datetime")
    outcomes = stored(with_next_vehicle(asked, boarded_vehicles(t.roster))
                      .join(warnings.select("request_id", "risk_level"), "request_id"), "warning_outcomes")
    for level in outcomes_by_level(outcomes).collect():  # four levels at most
        log.info("warnings and outcomes: %s", level.asDict())
    return outcomes.select("request_id", "risk_level", "trip_round_id", "arrival", "boarded", "standing")
