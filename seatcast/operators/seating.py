"""Seat labels rebuilt from taps with windows over each trip.

A trip is one run of one vehicle (``vehicle_id`` + ``depart_datetime``).
Riders of a trip are ordered by boarding time, then ``tap_id``.  A rider
with an alighting time after boarding is *usable*: only usable riders occupy
the bus.  Rows with a NULL trip key belong to no trip and are excluded before
any window, so they can never form one huge partition.

Occupancy (:func:`with_occupancy`) is an event sweep: every usable rider adds
a +1 boarding event and a -1 alighting event, alighting first at equal
instants, and a running sum over the trip's events gives the number already
on board.  The running sum is taken per trip-hour and offset by the totals
of the trip's earlier hours, so work per task is one trip-hour, with no
pairs.

Standing time (:func:`with_standing_seconds`) follows first-come
first-served seating: the seated riders are always the first ``C`` still on
board, so a rider sits once fewer than ``C`` earlier riders remain, which
happens at ``T``, the ``C``-th latest alighting time among earlier usable
riders.  ``T`` is found from short runs of boardings, so no list grows with
the whole trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C

TRIP_KEY = ("vehicle_id", "depart_datetime")
RIDER_ORDER = ("board_datetime", "tap_id")
# Boardings that share one running list of alighting times.
RUN_RIDERS = 256


def _usable() -> F.Column:
    return F.coalesce(F.col("alight_datetime") > F.col("board_datetime"), F.lit(False))


def trips_only(rides: DataFrame, trip=TRIP_KEY) -> DataFrame:
    """Rides whose trip key is complete."""
    cond = F.lit(True)
    for k in trip:
        cond = cond & F.col(k).isNotNull()
    return rides.where(cond)


def _event_block(t: F.Column) -> F.Column:
    """Hour of an event as a number that grows with time; NULL times first."""
    hour = F.year(t).cast("long") * 1000000 + F.dayofyear(t) * 100 + F.hour(t)
    return F.coalesce(hour, F.lit(-1).cast("long"))


def _events(rides: DataFrame, keep, trip, rider_id: str, board_delta: F.Column) -> DataFrame:
    """One boarding event per ride and one alighting event per usable ride,
    made in a single pass over ``rides``.  Boarding events carry the ``keep``
    columns; alighting events carry NULL there (they are only counted)."""
    board = F.struct(F.col("board_datetime").alias("t"), F.lit(1).alias("kind"),
                     board_delta.alias("delta"))
    alight = F.struct(F.col("alight_datetime").alias("t"), F.lit(0).alias("kind"),
                      F.lit(-1).alias("delta"))
    both = F.explode(F.array(board, F.when(_usable(), alight))).alias("_ev")
    is_board = F.col("_ev.kind") == 1
    return (rides.select(*trip, *keep, F.col(rider_id).alias("_rid"), both)
            .where(F.col("_ev").isNotNull())
            .select(*trip, *[F.when(is_board, F.col(c)).alias(c) for c in keep],
                    F.col("_ev.t").alias("_t"), F.col("_ev.kind").alias("_kind"), "_rid",
                    F.col("_ev.delta").alias("_delta")))


def _running_event_sum(events: DataFrame, trip, include_current: bool) -> DataFrame:
    """Add ``_running``: the sum of ``_delta`` over a trip's events in
    (``_t``, ``_kind``, ``_rid``) order, up to and optionally including each event.

    Computed in two levels so no window spans a whole trip: each trip-hour
    sums its deltas (a partial aggregate), a running sum over those block
    totals (one row per trip-hour) gives every block its offset, and the
    window inside a block adds the block's own earlier events.  Block totals
    are summed map-side before their shuffle, so only the events themselves
    are shuffled in full, once, by trip-hour.
    """
    events = events.withColumn("_eblock", _event_block(F.col("_t")))
    earlier_blocks = (Window.partitionBy(*trip).orderBy("_eblock")
                      .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (events.groupBy(*trip, "_eblock").agg(F.sum("_delta").alias("_block_sum"))
               .select(*trip, "_eblock",
                       F.coalesce(F.sum("_block_sum").over(earlier_blocks), F.lit(0))
                       .alias("_offset")))
    in_block = (Window.partitionBy(*trip, "_eblock").orderBy("_t", "_kind", "_rid")
                .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    running = F.coalesce(F.sum("_delta").over(in_block), F.lit(0)) + F.col("_offset")
    return (events.join(offsets, [*trip, "_eblock"])
            .withColumn("_running", running)
            .drop("_eblock", "_offset"))


def with_occupancy(rides: DataFrame, trip=TRIP_KEY, rider_id: str = "tap_id") -> DataFrame:
    """Add ``onboard_before``: earlier usable riders still on board at boarding.

    An earlier rider alighting at the same instant as this boarding has left.
    Unusable riders get a count too but never add to anyone's.  Rows with a
    NULL trip key are dropped.
    """
    rides = trips_only(rides, trip)
    events = _events(rides, keep=[f.name for f in rides.schema.fields if f.name not in trip],
                     trip=trip, rider_id=rider_id,
                     board_delta=F.when(_usable(), 1).otherwise(0))
    events = _running_event_sum(events, trip, include_current=False)
    return (events.where(F.col("_kind") == 1)
            .select(*rides.columns, F.col("_running").cast("int").alias("onboard_before")))


def with_is_standing(rides: DataFrame, seats: str = "seat_capacity") -> DataFrame:
    """``is_standing`` 'Y' when no seat was free at boarding, 'N' otherwise,
    NULL for unusable riders.  Needs ``onboard_before`` and ``seats``."""
    label = F.when(F.col("onboard_before") >= F.col(seats), "Y").otherwise("N")
    return rides.withColumn("is_standing", F.when(_usable(), label))


def with_standing_seconds(rides: DataFrame, trip=TRIP_KEY, rider_id: str = "tap_id",
                          seats: str = "seat_capacity",
                          seat_bound: DataFrame | None = None) -> DataFrame:
    """``is_standing`` and ``standing_seconds`` under first-come first-served seating.

    ``T`` is the ``seats``-th latest alighting time among earlier usable
    riders of the trip.  Without ``T``, or with ``T`` at or before boarding,
    the rider sits at once ('N', 0 s).  Otherwise 'Y' for
    ``min(T, alight) - board`` seconds, fractions kept.  Unusable riders get
    NULL for both.  Rows with a NULL trip key are dropped.

    Only the ``K`` latest alighting times of the earlier riders matter
    (``K`` = the most seats of any ride), and the K latest of a union are
    the K latest of the parts' K latest.  So a trip is cut into hours, and an
    hour into runs of ``RUN_RIDERS`` boardings.  Each run keeps its K latest
    alighting times, the runs before it combine theirs (a small per-trip
    table), and the running list per rider only spans its own run.  So even
    an hour with very many riders costs work in proportion to them.

    ``seat_bound``, when given, is a frame whose ``seats`` column holds every
    seat count the rides can have (the table the seats were joined from);
    ``K`` is then read from it instead of from another pass over ``rides``.
    """
    rides = trips_only(rides, trip).withColumn("_block", F.date_trunc("hour", F.col("board_datetime")))
    # K: the most seats any ride needs; one row.
    k_source = rides if seat_bound is None else seat_bound
    k_table = F.broadcast(k_source.agg(F.max(F.col(seats).cast("int")).alias("_k")))
    boarding = Window.partitionBy(*trip, "_block").orderBy("board_datetime", rider_id)
    rides = rides.crossJoin(k_table).withColumn(
        "_run", F.floor((F.row_number().over(boarding) - 1) / RUN_RIDERS).cast("int"))
    usable_alight = F.when(_usable(), F.col("alight_datetime"))

    def latest_k(values):
        return F.slice(F.sort_array(values, asc=False), 1, F.greatest(F.col("_k"), F.lit(1)))

    runs = (rides.groupBy(*trip, "_block", "_run", "_k")
            .agg(latest_k(F.collect_list(usable_alight)).alias("_run_top")))
    # One row per run: the running merge over a trip's runs stays small.
    before = (Window.partitionBy(*trip).orderBy("_block", "_run")
              .rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_prior", latest_k(F.flatten(F.collect_list("_run_top").over(before))))
    # One row per trip-hour, so that the rides join by the key they are already dealt by.
    blocks = runs.groupBy(*trip, "_block").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_run", "_prior"))), lambda run: run["_prior"]).alias("_priors"))
    in_run = (Window.partitionBy(*trip, "_block", "_run").orderBy("board_datetime", rider_id)
              .rowsBetween(Window.unboundedPreceding, -1))
    # Each rider takes one list along, not those of all runs of the hour.
    labelled = (rides.join(blocks, [*trip, "_block"], "left")
                .withColumn("_prior", F.get("_priors", F.col("_run"))).drop("_priors")
                .withColumn("_earlier", F.concat("_prior", F.collect_list(usable_alight).over(in_run))))
    # A column of its own, so that each list is sorted once, and only if it is long enough.
    count = F.col(seats).cast("int")
    labelled = labelled.withColumn("_t_free", F.when(
        F.size("_earlier") >= count, F.try_element_at(F.sort_array("_earlier", asc=False), count)))
    t_free = F.col("_t_free")
    stands = t_free.isNotNull() & (t_free > F.col("board_datetime"))
    seconds = C.seconds_between(F.col("board_datetime"), F.least(t_free, F.col("alight_datetime")))
    return (labelled
            .withColumn("is_standing",
                        F.when(_usable(), F.when(stands, "Y").otherwise("N")))
            .withColumn("standing_seconds",
                        F.when(_usable(), F.when(stands, seconds).otherwise(F.lit(0.0))))
            .drop("_t_free", "_block", "_run", "_k", "_prior", "_earlier"))


def peak_load(rides: DataFrame, trip=TRIP_KEY, rider_id: str = "tap_id") -> DataFrame:
    """Per trip: ``riders`` and ``peak_load``, the most riders on board at once.

    Only usable riders count; a rider is on board from boarding up to but
    excluding alighting.  Each trip-hour takes its running event sum and
    keeps its total and its highest running value; a trip's peak is the
    highest of (earlier hours' totals + that value) over its hours.  Events
    are shuffled once, by trip-hour, and never joined back.
    """
    rides = trips_only(rides, trip).where(_usable())
    ev = (_events(rides, keep=[], trip=trip, rider_id=rider_id, board_delta=F.lit(1))
          .withColumn("_eblock", _event_block(F.col("_t"))))
    in_block = (Window.partitionBy(*trip, "_eblock").orderBy("_t", "_kind", "_rid")
                .rowsBetween(Window.unboundedPreceding, 0))
    blocks = (ev.withColumn("_run", F.sum("_delta").over(in_block))
              .groupBy(*trip, "_eblock")
              .agg(F.sum("_delta").alias("_sum"), F.max("_run").alias("_max"),
                   F.sum("_kind").alias("_riders")))
    earlier = (Window.partitionBy(*trip).orderBy("_eblock")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (blocks.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
            .groupBy(*trip)
            .agg(F.sum("_riders").alias("riders"),
                 F.max(F.col("_offset") + F.col("_max")).cast("int").alias("peak_load")))
