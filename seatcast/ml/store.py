"""Model store: fitted pipelines saved below the workspace, keyed by what
they were trained on, so scoring jobs reuse a fit instead of repeating it.

A stored pair counts only once both models and their fit record are
written (a ``complete`` marker table is written last); a half-written
folder from an interrupted run is fitted again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from seatcast.ml.pipeline import BoostParams
from seatcast.ml.training import timed_fit
from seatcast.session import path_exists, work_path
from seatcast.sources.tables import table_version

_FIT_SCHEMA = "kind string, fit_seconds double, train_rows bigint"
# Bumped whenever the pipeline's stages change, so older stored fits are not reused.
PIPELINE_VERSION = 7


def store_key(data_dir: str, data_version: int, scope: str, params: BoostParams) -> str:
    text = json.dumps({"data": data_dir.rstrip("/"), "data_version": data_version, "scope": scope,
                       "version": PIPELINE_VERSION,
                       **params.as_dict()}, sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class StoredPair:
    """Models A and B of one scope, with their fit seconds and row counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.a = PipelineModel.load(self.path_a)
        self.b = PipelineModel.load(self.path_b)
        info = {r["kind"]: r for r in spark.read.parquet(f"{path}/fits").collect()}  # two rows
        self.fit_seconds = {k: r["fit_seconds"] for k, r in info.items()}
        self.train_rows = {k: r["train_rows"] for k, r in info.items()}

    @property
    def path_a(self) -> str:
        return f"{self.path}/A"

    @property
    def path_b(self) -> str:
        return f"{self.path}/B"


def stored_pair(spark: SparkSession, data_dir: str, scope: str, params: BoostParams,
                tables: Callable[[], tuple[DataFrame, DataFrame]]) -> StoredPair:
    """Load the pair for (data, scope, params), fitting and saving it first if
    needed, as when the roster's files have changed.  ``tables`` returns the
    learning tables of A and B."""
    version = table_version(spark, data_dir, "roster")
    path = work_path(spark, "models", scope, store_key(data_dir, version, scope, params))
    if not path_exists(spark, f"{path}/complete/_SUCCESS"):
        train_a, train_b = tables()
        # A and B are independent: fit them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=2) as pool:
            fit_a = pool.submit(timed_fit, train_a, "A", params)
            fit_b = pool.submit(timed_fit, train_b, "B", params)
            (model_a, secs_a), (model_b, secs_b) = fit_a.result(), fit_b.result()
        model_a.write().overwrite().save(f"{path}/A")
        model_b.write().overwrite().save(f"{path}/B")
        fits = [("A", secs_a, train_a.count()), ("B", secs_b, train_b.count())]
        spark.createDataFrame(fits, _FIT_SCHEMA).write.mode("overwrite").parquet(f"{path}/fits")
        spark.createDataFrame([(1,)], "complete int").write.mode("overwrite").parquet(f"{path}/complete")
    return StoredPair(spark, path)
