"""Classify hosts as scripted or human from their request patterns, using moderator verdicts as labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log,
    log1p,
    pmod,
    stddev_samp,
    struct,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from lootline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    bucket_start_micros,
    elapsed_micros,
    utc_date,
)
from lootline.models.evaluation import area_under_roc, report_quality
from lootline.models.linear import LinearModel, fit_linear
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.ordered import OrderedGroups, drop_copies
from lootline.operators.sessions import SESSION_GAP
from lootline.sinks.warehouse import Warehouse

HELD_OUT_DAYS = 7
SCRIPT_MODEL = "script_model"
_BEHAVIOUR_FEATURES = (
    "log_requests",
    "mean_pause",
    "pause_spread",
    "rapid",
    "in_session",
    "visits",
    "purchases",
    "small_hours",
)

# Feature hashing on the client name avoids maintaining a list of known clients.
_CLIENT_FEATURES = tuple(f"client_{bucket}" for bucket in range(16))
FEATURES = (*_BEHAVIOUR_FEATURES, *_CLIENT_FEATURES)

_DEFAULT_MODEL = LinearModel(0.0, {})


def extract_host_features(requests: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per ``host``: the length and spread of request intervals, request types and clients."""
    path, pause = col("url_path"), col("pause")
    client_bucket = pmod(
        xxhash64(substring_index("user_agent", "/", 1)), len(_CLIENT_FEATURES)
    )
    request_cols = [
        (path == "/").alias("is_visit"),
        path.startswith("/purchase").alias("is_purchase"),
        client_bucket.alias("client"),
    ]
    host_requests = requests.filter(col("host").isNotNull()).select(
        "host", "ts", "request_id", *request_cols
    )
    lagged = (
        OrderedGroups.by(host_requests, ["host"], ["ts", "request_id"], drop_copies)
        .with_previous("ts")
        .rows
    )
    log_pause = when(pause < SESSION_GAP, log1p(pause / SECOND))

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    # Impute typical human timing for hosts that never sent two requests in one session.
    return (
        lagged.withColumn("pause", elapsed_micros("previous.ts", "ts"))
        .groupBy("host")
        .agg(
            log(count("*")).alias("log_requests"),
            coalesce(avg(log_pause), log1p(lit(MINUTE / SECOND))).alias("mean_pause"),
            coalesce(stddev_samp(log_pause), lit(1.0)).alias("pause_spread"),
            fraction_where(pause < SECOND).alias("rapid"),
            fraction_where(pause < SESSION_GAP).alias("in_session"),
            fraction_where(col("is_visit")).alias("visits"),
            fraction_where(col("is_purchase")).alias("purchases"),
            fraction_where(
                unix_micros("ts") - bucket_start_micros("ts", DAY) < 6 * HOUR
            ).alias("small_hours"),
            *(
                fraction_where(col("client") == bucket).alias(name)
                for bucket, name in enumerate(_CLIENT_FEATURES)
            ),
        )
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each host's latest non-null ``verdict``, flagged as ``held_out`` if it is in the holdout period."""
    last_review_date = reviews.agg(F.max(utc_date("reviewed_at"))).scalar()
    return (
        reviews.filter(col("host").isNotNull() & col("is_scripted").isNotNull())
        .groupBy("host")
        .agg(F.max(struct("reviewed_at", "review_id", "is_scripted")).alias("latest"))
        .select(
            "host",
            col("latest.is_scripted").alias("verdict"),
            (
                date_diff(last_review_date, utc_date("latest.reviewed_at"))
                < HELD_OUT_DAYS
            ).alias("held_out"),
        )
    )


def detect_scripts(
    requests: DataFrame, reviews: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train and save ``SCRIPT_MODEL`` on the verdicts that are not held out, and score every host."""
    hosts = checkpoint_eagerly(
        extract_host_features(requests)
        .join(get_latest_verdicts(reviews), "host", "left")
        .fillna({"held_out": False})
    )
    labelled = hosts.filter(col("verdict").isNotNull())
    model = fit_linear(
        labelled.filter(~col("held_out")),
        FEATURES,
        col("verdict"),
        "binomial",
        _DEFAULT_MODEL,
    )
    model.save(warehouse, SCRIPT_MODEL)

    scored = hosts.select(
        "host", "verdict", "held_out", model.probability().alias("script_score")
    )
    test_set = scored.filter("held_out")
    auc = area_under_roc(test_set, "script_score", "verdict")
    report_quality(
        warehouse,
        SCRIPT_MODEL,
        "area_under_roc",
        test_set.count(),
        auc,
        model.is_trained,
        chance=0.5,
    )
    return scored


def score_hosts(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute ``script_score`` per ``host`` for any request log using the saved model."""
    score = LinearModel.load(warehouse, SCRIPT_MODEL).probability()
    return extract_host_features(requests).select("host", score.alias("script_score"))
