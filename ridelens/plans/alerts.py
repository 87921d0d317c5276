"""Alert rules engine: hourly detector runs, throttling with per-fingerprint cooldown, fan-out.

Running the detectors "at every hour" is done in one pass, not one job per
hour: each detector is rewritten over hour buckets (a ride created in hour b is
in the one-hour window of the run at b+1h, in the two-hour window of the runs at
b+1h and b+2h), and the seven-day rating window is tracked as a running state
that changes only when a rating enters or leaves it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.functions.rules import ALERT_RULES, SEVERITY_ORDER, fingerprint, severity_rank
from ridelens.plans.detectors import unified_alert_feed
from ridelens.session import fresh_workspace, materialize
from ridelens.sources.tables import as_tables

H_US = T.US_PER_HOUR


def rules_frame(spark) -> DataFrame:
    """The alert rules as a small table."""
    rows = [(t, SEVERITY_ORDER[s], float(m), int(c) * 60_000_000, ch) for t, s, m, c, ch in ALERT_RULES]
    return spark.createDataFrame(rows, "alert_type string, min_rank int, min_score double, cooldown_us long, "
                                       "channels array<string>")


def _in_span(col, start_us: int, end_us: int):
    us = T.micros(col)
    return (us >= F.lit(start_us)) & (us <= F.lit(end_us))


def hourly_payment_spikes(t, start_us: int, end_us: int, threshold_z: float = 3.5) -> DataFrame:
    r = (t.rides.where(F.col("price_final").isNotNull())
         .join(t.passengers.select(F.col("user_id").alias("passenger_id")), "passenger_id"))
    r = r.withColumn("run_at", F.timestamp_micros(
        T.micros(T.utc_hour_bucket("created_at")) + F.lit(H_US)))
    r = r.where(_in_span("run_at", start_us, end_us))
    per = r.groupBy("run_at", "passenger_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price_final").cast("double")).alias("spend"))
    cand = per.where((F.col("n") >= 3) | (F.col("spend") > 500))
    st = cand.groupBy("run_at").agg(F.avg("n").alias("mn"), F.stddev_samp("n").alias("sn"),
                                    F.avg("spend").alias("ms"), F.stddev_samp("spend").alias("ss"))
    z = (cand.join(st, "run_at")
         .withColumn("zr", (F.col("n") - F.col("mn")) / (F.col("sn") + 1e-8))
         .withColumn("zs", (F.col("spend") - F.col("ms")) / (F.col("ss") + 1e-8)))
    f = z.where((F.abs("zr") > threshold_z) | (F.col("zs") > threshold_z))
    score = F.least(F.lit(1.0), F.greatest(F.abs("zr"), F.col("zs")) / 10.0)
    return f.select(F.lit("PAYMENT_SPIKE").alias("alert_type"), F.col("passenger_id").alias("affected_entity"),
                    F.col("run_at").alias("detected_at"), score.alias("score")).withColumn(
        "severity", F.when(F.col("score") > 0.7, "HIGH").otherwise("MEDIUM"))


def hourly_surge_mismatches(t, start_us: int, end_us: int) -> DataFrame:
    r = t.rides.where((F.col("price_estimate") > 0) & F.col("price_final").isNotNull())
    ratio = F.col("price_final").cast("double") / F.col("price_estimate").cast("double")
    delta = F.abs(ratio - F.coalesce(F.col("surge_multiplier"), F.lit(1.0)))
    f = r.select(F.col("id").alias("affected_entity"), T.micros(T.utc_hour_bucket("created_at")).alias("b"),
                 delta.alias("delta")).where(F.col("delta") > 0.5)
    f = f.withColumn("k", F.explode(F.array(F.lit(1), F.lit(2))))
    f = f.withColumn("detected_at", F.timestamp_micros(F.col("b") + F.col("k") * F.lit(H_US)))
    f = f.where(_in_span("detected_at", start_us, end_us))
    return f.select(F.lit("SURGE_MISMATCH").alias("alert_type"), "affected_entity", "detected_at",
                    F.least(F.lit(1.0), F.col("delta") / 2.0).alias("score"),
                    F.when(F.col("delta") > 1, "HIGH").otherwise("MEDIUM").alias("severity"))


def hourly_rating_drift(t, start_us: int, end_us: int, days: int = 7, min_ratings: int = 5,
                        max_drift: float = 0.5) -> DataFrame:
    rides = t.rides.where(F.col("completed_at").isNotNull()).select(
        F.col("id").alias("ride_id"), "driver_id", T.micros(T.utc_hour_bucket("completed_at")).alias("b"))
    per = (t.ride_ratings.where(F.col("driver_rating").isNotNull()).join(rides, "ride_id")
           .groupBy("driver_id", "b").agg(F.sum("driver_rating").cast("double").alias("s"),
                                          F.count(F.lit(1)).alias("c")))
    span = days * 24 * H_US
    events = per.select("driver_id", (F.col("b") + H_US).alias("t"), "s", "c").unionByName(
        per.select("driver_id", (F.col("b") + H_US + span).alias("t"),
                   F.negative("s").alias("s"), F.negative("c").alias("c")))
    events = events.groupBy("driver_id", "t").agg(F.sum("s").alias("ds"), F.sum("c").alias("dc"))
    w = Window.partitionBy("driver_id").orderBy("t")
    state = (events.withColumn("S", F.sum("ds").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("N", F.sum("dc").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("t_next", F.lead("t").over(w)))
    hist = t.drivers.select(F.col("user_id").alias("driver_id"), F.col("rating_average").alias("hist"))
    q = state.join(hist, "driver_id").withColumn("avg", F.col("S") / F.col("N")) \
        .withColumn("drift", F.abs(F.col("avg") - F.col("hist")))
    q = q.where((F.col("N") >= min_ratings) & (F.col("drift") > max_drift) & F.col("t_next").isNotNull())
    lo = F.greatest(F.col("t"), F.lit(start_us))
    hi = F.least(F.col("t_next") - H_US, F.lit(end_us))
    q = q.where(lo <= hi).withColumn("h", F.explode(F.sequence(lo, hi, F.lit(H_US))))
    return q.select(F.lit("RATING_DRIFT").alias("alert_type"), F.col("driver_id").alias("affected_entity"),
                    F.timestamp_micros("h").alias("detected_at"),
                    F.least(F.lit(1.0), F.col("drift") / 2.0).alias("score"),
                    F.when(F.col("drift") < 1, "MEDIUM").otherwise("HIGH").alias("severity"))


def hourly_alert_feed(spark, source, as_of=T.AS_OF, span_start=None) -> DataFrame:
    """Detector output of every full UTC hour from the first activity hour up to ``as_of``."""
    t = as_tables(spark, source)
    end_us = int(T.as_utc(as_of).timestamp() * 1_000_000)
    if span_start is None:
        first = t.rides.agg(F.min("created_at")).first()[0]
        first = T.as_utc(first) if first is not None else T.as_utc(as_of)
        span_start = first.replace(minute=0, second=0, microsecond=0)
    start_us = int(T.as_utc(span_start).timestamp() * 1_000_000)
    parts = [hourly_payment_spikes(t, start_us, end_us), hourly_surge_mismatches(t, start_us, end_us),
             hourly_rating_drift(t, start_us, end_us)]
    return reduce(DataFrame.unionByName, parts)


def throttle(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Outcome per alert: 'no_rule', 'sent' or 'throttled'.

    An alert is sent when its type has a rule, severity and score reach the
    rule's floors, and no alert of the same fingerprint was sent less than the
    cooldown before it. That depends on earlier *sent* alerts, so it is a fold
    over each fingerprint's alerts in time order; a fingerprint holds one alert
    per detector run, so its list is bounded by the number of runs.
    """
    a = (alerts.withColumn("fingerprint", fingerprint("alert_type", "affected_entity"))
         .join(F.broadcast(rules.drop("channels")), "alert_type", "left"))
    qual = (F.col("min_rank").isNotNull() & (severity_rank("severity") >= F.col("min_rank"))
            & (F.col("score") >= F.col("min_score")))
    a = a.withColumn("__us", T.micros("detected_at")).withColumn("__q", F.coalesce(qual, F.lit(False)))
    item = F.struct(F.col("__us").alias("us"), F.negative("score").alias("neg_score"),
                    F.col("affected_entity").alias("entity"), F.col("__q").alias("q"))
    grouped = a.where(F.col("min_rank").isNotNull()).groupBy("fingerprint", "cooldown_us").agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    fold = F.expr(
        "aggregate(items, named_struct('last', CAST(NULL AS BIGINT), 'sent', CAST(array() AS ARRAY<BIGINT>)), "
        "(acc, x) -> IF(x.q AND (acc.last IS NULL OR x.us - acc.last >= cooldown_us), "
        "named_struct('last', x.us, 'sent', array_append(acc.sent, x.us)), acc)).sent")
    sent = grouped.select("fingerprint", F.explode(fold).alias("__us")).withColumn("__sent", F.lit(True))
    out = a.join(sent, ["fingerprint", "__us"], "left")
    outcome = (F.when(F.col("min_rank").isNull(), "no_rule")
               .when(F.col("__sent"), "sent").otherwise("throttled"))
    return out.withColumn("outcome", outcome).drop("__us", "__q", "__sent", "min_rank", "min_score", "cooldown_us")


def alert_throttling(spark, source, as_of=T.AS_OF, span_start=None) -> DataFrame:
    """Alert rules applied to hourly detector output over the whole period."""
    t = as_tables(spark, source)
    feed = hourly_alert_feed(spark, t, as_of, span_start)
    return throttle(feed, rules_frame(spark)).select(
        "alert_type", "affected_entity", "detected_at", "fingerprint", "severity", "score", "outcome")


def fan_out(sent: DataFrame, rules: DataFrame) -> DataFrame:
    """One delivery row per sent alert and channel of its rule."""
    ch = F.broadcast(rules.select("alert_type", "channels"))
    msg = F.format_string("[%s] %s alert for %s (score %.2f)", F.col("severity"), F.col("alert_type"),
                          F.col("affected_entity"), F.col("score"))
    return (sent.join(ch, "alert_type").select("alert_type", "affected_entity", "detected_at",
                                               F.explode("channels").alias("channel"), "severity",
                                               msg.alias("message")))


def alert_channel_fanout(spark, source, as_of=T.AS_OF, span_start=None) -> DataFrame:
    """Delivery rows for every sent alert of the hourly throttling run."""
    th = alert_throttling(spark, source, as_of, span_start)
    return fan_out(th.where(F.col("outcome") == "sent"), rules_frame(spark))


def detect_and_alert_run(spark, source, as_of=T.AS_OF, deliveries: str | None = None) -> DataFrame:
    """Run all detectors once, pass their alerts through the rules with fresh cooldown state, and count the outcomes.

    The delivery rows of the sent alerts are stored under ``deliveries`` (a new folder by default).
    """
    rules = rules_frame(spark)
    th = materialize(throttle(unified_alert_feed(spark, source, as_of), rules))
    fan_out(th.where(F.col("outcome") == "sent"), rules).write.mode("overwrite").parquet(
        deliveries or fresh_workspace(spark, "alert_deliveries"))
    return th.agg(F.count(F.lit(1)).alias("processed"),
                  F.count(F.when(F.col("outcome") == "sent", 1)).alias("sent"),
                  F.count(F.when(F.col("outcome") == "throttled", 1)).alias("throttled"),
                  F.count(F.when(F.col("outcome") == "no_rule", 1)).alias("no_rule"))
