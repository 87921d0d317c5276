"""Serving-model monitoring from the prediction log: quality, latency and A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.quantiles import grouped_quantiles
from ridelens.operators.ranking import group_positions
from ridelens.operators.ranks import average_ranks
from ridelens.operators.stats import normal_upper_tail
from ridelens.sources.tables import as_tables

REGRESSION_MODELS = ["demand_forecast", "surge_predictor", "eta_estimator"]
CLASSIFICATION_MODELS = ["churn_classifier", "fraud_detector"]


def prediction_log(t) -> DataFrame:
    """The log with shipper retries removed (rows equal in model, variant, seq are copies)."""
    return t.prediction_log.dropDuplicates(["model", "variant", "seq"])


def _variant_aggs() -> list:
    a, p = F.col("actual"), F.col("prediction")
    has = a.isNotNull()
    n = F.count(F.when(has, 1))
    sse = F.sum(F.when(has, F.pow(a - p, 2)))
    sst = F.var_pop(F.when(has, a)) * n
    return [
        F.max_by("version", F.struct("logged_at", "seq")).alias("version"),
        n.alias("n"),
        F.avg(F.when(has, F.abs(p - a))).alias("mae"),
        (100.0 * F.avg(F.when(has, F.abs((a - p) / (a + 1e-8))))).alias("mape"),
        F.when(n >= 2, 1.0 - sse / (sst + 1e-8)).alias("r2"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    ]


def _with_variant_p99(log: DataFrame, agg: DataFrame) -> DataFrame:
    p99 = grouped_quantiles(log, "latency_ms", ["model", "variant"], {"p99_latency_ms": 0.99})
    return agg.join(p99, ["model", "variant"], "left")


def variant_metrics(spark, source) -> DataFrame:
    """Quality and latency per model and serving variant."""
    t = as_tables(spark, source)
    log = prediction_log(t)
    return _with_variant_p99(log, log.groupBy("model", "variant").agg(*_variant_aggs()))


def _wilcoxon_greater(pairs: DataFrame) -> DataFrame:
    """One-sided signed-rank test per model on ``d`` (H1: d > 0), normal approximation."""
    nz = pairs.where(F.col("d") != 0).withColumn("absd", F.abs("d"))
    r = average_ranks(nz, "absd", ["model"], {"pos": (F.col("d") > 0).cast("long")})
    stats = r.groupBy("model").agg(
        F.sum(F.col("pos") * F.col("avg_rank")).alias("w_plus"),
        F.sum("cnt").alias("n_r"),
        F.sum(F.pow(F.col("cnt"), 3) - F.col("cnt")).alias("ties"))
    n = F.col("n_r").cast("double")
    mean = n * (n + 1) / 4.0
    var = n * (n + 1) * (2 * n + 1) / 24.0 - F.col("ties") / 48.0
    z = F.when(var > 0, (F.col("w_plus") - mean) / F.sqrt(var))
    return stats.select("model", normal_upper_tail(z).alias("p_value"))


def shadow_ab_decision(spark, source, min_samples: int = 100, alpha: float = 0.05,
                       max_latency_delta_ms: float = 2.0) -> DataFrame:
    """Compare the shadow variant with production per model and recommend an action."""
    t = as_tables(spark, source)
    log = prediction_log(t)
    known = log.where(F.col("actual").isNotNull()).withColumn("abs_err", F.abs(F.col("prediction") - F.col("actual")))
    pos = group_positions(known, ["logged_at", "seq"], ["model", "variant"])
    prod = pos.where(F.col("variant") == "production").select("model", "position", F.col("abs_err").alias("e_p"))
    shad = pos.where(F.col("variant") == "shadow").select("model", "position", F.col("abs_err").alias("e_s"))
    counts = known.groupBy("model").agg(
        F.count(F.when(F.col("variant") == "production", 1)).alias("n_p"),
        F.count(F.when(F.col("variant") == "shadow", 1)).alias("n_s"))
    counts = counts.withColumn("n_samples", F.least("n_p", "n_s")).where(F.col("n_samples") >= min_samples)
    pairs = prod.join(shad, ["model", "position"]).withColumn("d", F.col("e_p") - F.col("e_s"))
    pvals = _wilcoxon_greater(pairs)
    vm = _with_variant_p99(log, log.groupBy("model", "variant").agg(*_variant_aggs()))
    p = vm.where(F.col("variant") == "production").select("model", *[F.col(c).alias(f"p_{c}") for c in ("mae", "mape", "r2", "mean_latency_ms")])
    s = vm.where(F.col("variant") == "shadow").select("model", *[F.col(c).alias(f"s_{c}") for c in ("mae", "mape", "r2", "mean_latency_ms")])
    j = counts.join(p, "model").join(s, "model").join(pvals, "model", "left")
    out = j.select(
        "model", "n_samples",
        (F.col("s_mae") - F.col("p_mae")).alias("mae_delta"),
        (F.col("s_mape") - F.col("p_mape")).alias("mape_delta"),
        (F.col("s_r2") - F.col("p_r2")).alias("r2_delta"),
        (F.col("s_mean_latency_ms") - F.col("p_mean_latency_ms")).alias("latency_delta"),
        "p_value")
    sig = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    better = F.coalesce((F.col("mae_delta") < 0) & (F.col("mape_delta") < 0), F.lit(False))
    rec = (F.when(sig & better & (F.col("latency_delta") <= max_latency_delta_ms), "promote")
           .when((F.col("n_samples") >= 2 * min_samples) & ~better, "reject")
           .otherwise("keep_testing"))
    return out.withColumn("is_significant", sig).withColumn("recommendation", rec)


def latency_report(spark, source) -> DataFrame:
    """Serving latency per model in milliseconds, rounded half to even."""
    t = as_tables(spark, source)
    log = prediction_log(t)
    agg = log.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_calls"), F.avg("latency_ms").alias("mean"), F.max("latency_ms").alias("max"))
    q = grouped_quantiles(log, "latency_ms", ["model"], {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return agg.join(q, "model").select(
        "model", "n_calls", F.bround("mean", 2).alias("mean_ms"), F.bround("p50", 2).alias("p50_ms"),
        F.bround("p95", 2).alias("p95_ms"), F.bround("p99", 2).alias("p99_ms"), F.bround("max", 2).alias("max_ms"))


def regression_metrics(spark, source, models=REGRESSION_MODELS) -> DataFrame:
    """MAE, RMSE, R-squared, MAPE and share within 10 % per model, variant and version."""
    t = as_tables(spark, source)
    k = prediction_log(t).where(F.col("model").isin(list(models)) & F.col("actual").isNotNull())
    a, p = F.col("actual"), F.col("prediction")
    n = F.count(F.lit(1))
    sst = F.var_pop(a) * n
    nz = a != 0
    agg = k.groupBy("model", "variant", "version").agg(
        n.alias("n"), F.avg(F.abs(p - a)).alias("mae"), F.sqrt(F.avg(F.pow(p - a, 2))).alias("rmse"),
        F.sum(F.pow(a - p, 2)).alias("__sse"), sst.alias("__sst"),
        F.avg(F.when(nz, F.abs(a - p) / F.abs(a))).alias("__mape"),
        F.count(F.when(nz & (F.abs(p - a) <= 0.1 * F.abs(a)), 1)).alias("__within"))
    return agg.select("model", "variant", "version", "n", "mae", "rmse",
                      F.when(F.col("__sst") != 0, 1.0 - F.col("__sse") / F.col("__sst")).alias("r2"),
                      (100.0 * F.col("__mape")).alias("mape"),
                      (F.col("__within") / F.col("n")).alias("within_10pct"))


def _auc(k: DataFrame, keys: list[str]) -> DataFrame:
    r = average_ranks(k, "prediction", keys, {"pos": F.col("actual").cast("long")})
    s = r.groupBy(*keys).agg(F.sum(F.col("pos") * F.col("avg_rank")).alias("rpos"),
                             F.sum("pos").alias("npos"), F.sum("cnt").alias("ntot"))
    nneg = F.col("ntot") - F.col("npos")
    auc = F.when((F.col("npos") > 0) & (nneg > 0),
                 (F.col("rpos") - F.col("npos") * (F.col("npos") + 1) / 2.0) / (F.col("npos") * nneg))
    return s.select(*keys, auc.alias("auc"))


def classification_metrics(spark, source, threshold: float = 0.5, models=CLASSIFICATION_MODELS) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC per model and variant."""
    t = as_tables(spark, source)
    k = prediction_log(t).where(F.col("model").isin(list(models)) & F.col("actual").isNotNull())
    pred = F.col("prediction") >= threshold
    pos = F.col("actual") == 1
    agg = k.groupBy("model", "variant").agg(
        F.count(F.when(pred & pos, 1)).alias("tp"), F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"), F.count(F.when(~pred & pos, 1)).alias("fn"),
        F.avg("actual").alias("positive_rate"))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    c = F.col
    out = agg.select(
        "model", "variant", "tp", "fp", "tn", "fn",
        ratio(c("tp") + c("tn"), c("tp") + c("fp") + c("tn") + c("fn")).alias("accuracy"),
        ratio(c("tp"), c("tp") + c("fp")).alias("precision"),
        ratio(c("tp"), c("tp") + c("fn")).alias("recall"), "positive_rate")
    out = out.withColumn("f1", ratio(2 * c("precision") * c("recall"), c("precision") + c("recall")))
    return (out.join(_auc(k, ["model", "variant"]), ["model", "variant"], "left")
            .select("model", "variant", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1",
                    "auc", "positive_rate"))


# Reference SQL (DuckDB dialect) over the de-duplicated prediction log.

_DEDUPED_LOG_SQL = """
SELECT * FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY model, variant, seq ORDER BY logged_at) = 1
"""

LATENCY_REPORT_SQL = f"""
SELECT model, count(*) AS n_calls, round_even(avg(latency_ms), 2) AS mean_ms,
       round_even(quantile_cont(latency_ms, 0.5), 2) AS p50_ms,
       round_even(quantile_cont(latency_ms, 0.95), 2) AS p95_ms,
       round_even(quantile_cont(latency_ms, 0.99), 2) AS p99_ms,
       round_even(max(latency_ms), 2) AS max_ms
FROM ({_DEDUPED_LOG_SQL}) GROUP BY model
"""

REGRESSION_METRICS_SQL = f"""
SELECT model, variant, version, count(*) AS n,
       avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       CASE WHEN var_pop(actual) * count(*) <> 0
            THEN 1 - sum((actual - prediction) * (actual - prediction)) / (var_pop(actual) * count(*)) END AS r2,
       100 * avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape,
       count(*) FILTER (WHERE actual <> 0 AND abs(prediction - actual) <= 0.1 * abs(actual)) / count(*) AS within_10pct
FROM ({_DEDUPED_LOG_SQL})
WHERE model IN ('demand_forecast', 'surge_predictor', 'eta_estimator') AND actual IS NOT NULL
GROUP BY model, variant, version
"""

VARIANT_METRICS_SQL = f"""
SELECT model, variant,
       arg_max(version, logged_at::VARCHAR || lpad(CAST(seq AS VARCHAR), 20, '0')) AS version,
       count(actual) AS n,
       avg(abs(prediction - actual)) AS mae,
       100 * avg(abs((actual - prediction) / (actual + 1e-8))) AS mape,
       CASE WHEN count(actual) >= 2 THEN
         1 - sum((actual - prediction) * (actual - prediction)) / (var_pop(actual) * count(actual) + 1e-8) END AS r2,
       avg(latency_ms) AS mean_latency_ms,
       quantile_cont(latency_ms, 0.99) AS p99_latency_ms
FROM ({_DEDUPED_LOG_SQL}) GROUP BY model, variant
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH k AS (
  SELECT * FROM ({_DEDUPED_LOG_SQL})
  WHERE model IN ('churn_classifier', 'fraud_detector') AND actual IS NOT NULL
), c AS (
  SELECT model, variant,
         count(*) FILTER (WHERE prediction >= 0.5 AND actual = 1) AS tp,
         count(*) FILTER (WHERE prediction >= 0.5 AND actual <> 1) AS fp,
         count(*) FILTER (WHERE prediction < 0.5 AND actual <> 1) AS tn,
         count(*) FILTER (WHERE prediction < 0.5 AND actual = 1) AS fn,
         avg(actual) AS positive_rate
  FROM k GROUP BY model, variant
), r AS (
  SELECT model, variant, actual,
         rank() OVER (PARTITION BY model, variant ORDER BY prediction)
           + (count(*) OVER (PARTITION BY model, variant, prediction) - 1) / 2.0 AS avg_rank
  FROM k
), a AS (
  SELECT model, variant, count(*) FILTER (WHERE actual = 1) AS np, count(*) FILTER (WHERE actual <> 1) AS nn,
         sum(avg_rank) FILTER (WHERE actual = 1) AS rp
  FROM r GROUP BY model, variant
), m AS (
  SELECT c.*,
         CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN np > 0 AND nn > 0 THEN (rp - np * (np + 1) / 2.0) / (np * nn) END AS auc
  FROM c JOIN a USING (model, variant)
)
SELECT model, variant, tp, fp, tn, fn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       auc, positive_rate
FROM m
"""
