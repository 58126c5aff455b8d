"""Jobs over the labelled roster: cleaning, profiles, splits, dictionaries,
golden-sample pools and compaction.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.operators import encoding as E
from seatcast.operators import profile as P
from seatcast.operators import roster as R
from seatcast.operators import sampling as SM
from seatcast.operators import splits as SP
from seatcast.operators import taps as TP
from seatcast.operators.quantiles import approx_quantiles
from seatcast.operators.risk import segment_stats
from seatcast.session import fresh_path, stored
from seatcast.sources import compaction as CP
from seatcast.sources.tables import Tables

log = logging.getLogger(__name__)


def training_rows(roster: DataFrame) -> DataFrame:
    """Clean rows boarding before the temporal cutoff."""
    return R.drop_unalighted(roster).where(C.is_training())


def model_dictionaries(roster: DataFrame) -> DataFrame:
    """(model, feature, value, code): A from all training rows, B from the
    training rows whose rider stood."""
    train = training_rows(roster)
    a = E.category_dictionary(train).withColumn("model", F.lit("A"))
    b = E.category_dictionary(train.where(F.col("is_standing") == "Y")).withColumn("model", F.lit("B"))
    return a.unionByName(b).select("model", "feature", "value", "code")


def labelled_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rides with the binary standing label; missing headways kept."""
    return R.labelled_roster(Tables(spark, data_dir).roster)


def standing_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rides whose rider really stood: the seconds model's rows."""
    return R.standing_population(Tables(spark, data_dir).roster).select(
        "ride_id", "board_datetime", "route_id", "board_stop_id", "alight_stop_id", "hour",
        "standing_seconds")


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows with all eight model features present."""
    return R.complete_rows(Tables(spark, data_dir).roster).select("ride_id", *C.FEATURES)


def temporal_split(spark: SparkSession, data_dir: str, cutoff: str = C.TEMPORAL_CUTOFF) -> DataFrame:
    """Clean rows split at the cutoff: training before it, validation from it on."""
    rows = R.with_label(R.drop_unalighted(Tables(spark, data_dir).roster))
    return SP.temporal_split(rows, cutoff).select("ride_id", "board_datetime", "y_standing",
                                                  "is_valid")


def stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of clean rows keeping each class's share exactly."""
    rows = R.with_label(R.drop_unalighted(Tables(spark, data_dir).roster)).select(
        "ride_id", "y_standing")
    return SP.quota_split(rows, fraction, seed, cls="y_standing").select(
        "ride_id", "y_standing", "is_valid")


def random_standing_split(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                          seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of standing rows for the seconds model.

    The order of rows also hashes the split's name, so that rides held out here are
    not those that the class split holds out.
    """
    rows = (R.drop_unalighted(Tables(spark, data_dir).roster)
            .where((F.col("is_standing") == "Y") & F.col("standing_seconds").isNotNull())
            .select("ride_id", "standing_seconds"))
    return SP.quota_split(rows, fraction, f"standing:{seed}").select("ride_id", "standing_seconds", "is_valid")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation sizes of both models under the temporal split."""
    return P.split_summary(Tables(spark, data_dir).roster)


def roster_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values for every roster column."""
    return P.null_profile(Tables(spark, data_dir).roster)


def roster_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per standing label, with shares, most frequent first."""
    return P.class_balance(Tables(spark, data_dir).roster)


def segment_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rides per route, stop pair and hour over all dates."""
    return R.segment_support(Tables(spark, data_dir).roster)


def segment_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment of training rides: support, standing share, mean standing time."""
    return segment_stats(Tables(spark, data_dir).roster)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes of model A's categorical values from training rows."""
    return E.category_dictionary(training_rows(Tables(spark, data_dir).roster))


def category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of categories per categorical feature in training rows."""
    return E.cardinalities(E.category_dictionary(training_rows(Tables(spark, data_dir).roster)))


def export_category_dictionaries(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Both models' dictionaries; also written as nested JSON
    ``{feature: {value: code}}``, one document per model."""
    dicts = model_dictionaries(Tables(spark, data_dir).roster)
    out = out_dir or fresh_path(spark, "dictionaries")
    write_dictionaries_json(dicts, out)
    sizes = dicts.groupBy("model", "feature").count().collect()  # models x features rows
    log.info("categories per feature: %s",
             {f"{r['model']}.{r['feature']}": r["count"] for r in sizes})
    return dicts


def write_dictionaries_json(dicts: DataFrame, out: str) -> None:
    """One UTF-8 JSON document per model: ``{feature: {value: code}}``.

    The nesting is built with map aggregates on the executors; each model's
    document is as large as its dictionary, which routes and stops bound.
    """
    nested = (dicts.groupBy("model", "feature")
              .agg(F.map_from_entries(F.collect_list(F.struct("value", "code"))).alias("codes"))
              .groupBy("model")
              .agg(F.map_from_entries(F.collect_list(F.struct("feature", "codes"))).alias("dictionary")))
    (nested.select("model", F.to_json("dictionary").alias("value"))
     .write.mode("overwrite").partitionBy("model").text(out))


def read_dictionary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionaries written by :func:`write_dictionaries_json` back as rows."""
    docs = spark.read.text(path)
    parsed = docs.select("model", F.from_json("value", "map<string,map<string,int>>").alias("d"))
    return (parsed.select("model", F.explode("d").alias("feature", "codes"))
            .select("model", "feature", F.explode("codes").alias("value", "code")))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rides with categoricals replaced by model A's codes and numbers as doubles."""
    roster = Tables(spark, data_dir).roster
    dictionary = stored(E.category_dictionary(training_rows(roster)), "dictionary")
    rows = R.drop_unalighted(roster).select(
        "ride_id", *C.CATEGORICAL_FEATURES,
        F.col("hour").cast("double").alias("hour"),
        F.col("is_holiday").cast("double").alias("is_holiday"),
        C.nan_to_null("headway_sec").cast("double").alias("headway_sec"))
    return E.encode(rows, dictionary).select("ride_id", *C.FEATURES)


def request_features(requests: DataFrame) -> DataFrame:
    """Scan requests reduced to one row each with weekday and hour of the planned ride."""
    return (TP.earliest_requests(requests)
            .withColumn("weekday", C.weekday_label("board_datetime"))
            .withColumn("hour", F.hour("board_datetime").cast("tinyint")))


def unseen_category_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan requests a model dictionary cannot encode, with the first failing feature.

    The seconds model learns from a part of the standing model's rows, so a value
    that it knows is known to both.
    """
    t = Tables(spark, data_dir)
    standing = training_rows(t.roster).where(F.col("is_standing") == "Y")
    known = stored(E.category_values(standing), "dictionary")
    checked = E.first_unknown(request_features(t.scan_requests), [known])
    return checked.where(F.col("reason").isNotNull()).select("request_id", "reason")


def headway_tail_bounds(spark: SparkSession, data_dir: str, lo: float = 0.01,
                        hi: float = 0.99) -> DataFrame:
    """Exact interpolated headway quantiles of complete rows."""
    return SM.headway_tails(Tables(spark, data_dir).roster, lo, hi)


def headway_tail_bounds_approx(spark: SparkSession, data_dir: str, lo: float = 0.01,
                               hi: float = 0.99, accuracy: int = 20000) -> DataFrame:
    """Approximate headway quantiles for long histories (rank error n / accuracy)."""
    return approx_quantiles(Tables(spark, data_dir).roster, "headway_sec", [lo, hi],
                            ["p_lo", "p_hi"], accuracy=accuracy).select("p_lo", "p_hi")


_POOL_COLUMNS = ("ride_id", "route_id", "board_stop_id", "alight_stop_id", "hour", "support")


def common_segment_pool(spark: SparkSession, data_dir: str,
                        min_support: int = SM.COMMON_MIN_SUPPORT) -> DataFrame:
    """Complete rows on well-supported segments."""
    return SM.common_pool(Tables(spark, data_dir).roster, min_support).select(*_POOL_COLUMNS)


def rare_segment_pool(spark: SparkSession, data_dir: str, lo: int = SM.RARE_SUPPORT[0],
                      hi: int = SM.RARE_SUPPORT[1]) -> DataFrame:
    """Complete rows on thinly supported segments."""
    return SM.rare_pool(Tables(spark, data_dir).roster, lo, hi).select(*_POOL_COLUMNS)


def boundary_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows at night hours or in either 1 % headway tail."""
    return SM.boundary_pool(Tables(spark, data_dir).roster).select("ride_id", "hour", "headway_sec")


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(n, pool) complete rows, repeatable from the seed."""
    pool = R.complete_rows(Tables(spark, data_dir).roster)
    return SM.seeded_sample(pool, n, seed).select("ride_id", "route_id", "hour")


def golden_pool_union(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Common, rare and boundary draws stacked with their sample type."""
    return SM.golden_draws(Tables(spark, data_dir).roster, seed,
                           ["ride_id", "route_id", "hour", "headway_sec"])


def golden_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows drawn per golden sample type (0 for an empty pool)."""
    return SM.pool_draw_counts(Tables(spark, data_dir).roster)


def redelivered_roster_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service days whose rides were delivered more than once."""
    from seatcast.operators.reports import redelivered_days

    return redelivered_days(Tables(spark, data_dir).roster)


def compact_daily_rosters(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Compact the roster into the month-partitioned modelling table and read it back."""
    out = out_path or fresh_path(spark, "compacted")
    CP.compact(Tables(spark, data_dir).roster, out)
    return CP.read_compacted(spark, out)


def compact_every_nth_day(spark: SparkSession, data_dir: str, n: int = 2,
                          out_path: str | None = None) -> DataFrame:
    """Compact only every n-th service day present; returns rows per kept day."""
    roster = Tables(spark, data_dir).roster
    kept = CP.every_nth_day(roster, n)
    out = out_path or fresh_path(spark, "compacted_every_nth")
    CP.compact(kept, out)
    return kept.groupBy("service_date").agg(F.count(F.lit(1)).alias("rows"))

