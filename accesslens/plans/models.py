"""Learned reports: robot-like addresses and a daily traffic forecast.

Features are per-address or per-day aggregates computed on Spark with
grouped aggregations. The classifier is MLlib's logistic regression
(distributed gradient steps over the feature table). The forecast fits each
site's daily series - one row per calendar day - in one task with numpy,
choosing per site between a flat level, a weekday profile and a trend times
the profile by backtesting on the last days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.timecols import floor_to_seconds, utc_day, utc_hour
from accesslens.plans.common import ROBOT_PATHS
from accesslens.session import ship_package
from accesslens.sources.tables import read_log_snapshot

# Behaviour features the classifier learns from; none of them looks at the
# agent text or at robot-path fetches, which only define the weak labels.
BEHAVIOUR_FEATURES = [
    "log_requests", "path_diversity", "error_share", "head_share", "no_referer_share",
    "night_share", "log_bytes_per_request", "log_seconds_per_request", "agents",
    "active_days_share", "static_share", "query_share", "peak_minute_share",
]

# Paths of page assets (images, styles, scripts, fonts) that browsers fetch
# along with pages and most crawlers skip.
STATIC_PATH_PATTERN = r"\.(png|jpe?g|gif|css|js|ico|svg|woff2?)(\?|$)|^/static/"

# Agent text marking a self-declared robot (case-insensitive) for labelling.
ROBOT_AGENT_PATTERN = "(?i)(bot|crawl|spider|slurp|fetch)"


def address_features(log: DataFrame) -> DataFrame:
    """One row per (site, remote_addr) with behaviour features and a weak label:
    1 for an address that declares itself a robot in its agent or fetched
    the robots file or feed (the notebook's probable robots), 0 for other
    browser agents, NULL otherwise (scored, not trained on).

    Rows are first reduced to ``(site, address, path)`` and
    ``(site, address, day)`` pairs so the distinct counts never gather one
    busy address's rows in one place.
    """
    base = log.filter(F.col("remote_addr").isNotNull())
    t = F.unix_micros("time") / 1e6
    main = base.groupBy("site", "remote_addr").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("_err"),
        F.count_if(F.upper(F.col("method")) == "HEAD").alias("_head"),
        F.count_if(F.col("http_referer") == "-").alias("_noref"),
        F.count_if(utc_hour("time").between(0, 5)).alias("_night"),
        F.sum(F.col("body_bytes_sent").cast("long")).alias("_bytes"),
        (F.max(t) - F.min(t)).alias("_span"),
        F.max(F.col("http_user_agent").rlike(ROBOT_AGENT_PATTERN).cast("int")).alias("_agent_bot"),
        F.max(F.col("path").isin(ROBOT_PATHS).cast("int")).alias("_robots"),
        F.max(F.col("http_user_agent").startswith("Mozilla").cast("int")).alias("_mozilla"),
        F.count_if(F.col("path").rlike(STATIC_PATH_PATTERN)).alias("_static"),
        F.count_if(F.col("path").contains("?")).alias("_query"))
    paths = (base.groupBy("site", "remote_addr", "path").agg(F.lit(1).alias("_x"))
             .groupBy("site", "remote_addr").agg(F.count(F.lit(1)).alias("_paths")))
    agents = (base.groupBy("site", "remote_addr", "http_user_agent").agg(F.lit(1).alias("_x"))
              .groupBy("site", "remote_addr").agg(F.count(F.lit(1)).alias("agents")))
    days = (base.filter(F.col("time").isNotNull())
            .groupBy("site", "remote_addr", utc_day("time").alias("d")).agg(F.lit(1).alias("_x"))
            .groupBy("site", "remote_addr").agg(F.count(F.lit(1)).alias("_days")))
    peak = (base.filter(F.col("time").isNotNull())
            .groupBy("site", "remote_addr", floor_to_seconds("time", 60).alias("m"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .groupBy("site", "remote_addr").agg(F.max("_c").alias("_peak")))
    span_days = (base.groupBy("site").agg(
        ((F.max(F.unix_micros("time")) - F.min(F.unix_micros("time"))) / 86_400e6 + 1)
        .alias("_site_days")))
    f = (main.join(paths, ["site", "remote_addr"]).join(agents, ["site", "remote_addr"])
         .join(days, ["site", "remote_addr"], "left").join(peak, ["site", "remote_addr"], "left")
         .join(span_days, "site"))
    n = F.col("requests")
    label = (F.when((F.col("_agent_bot") == 1) | (F.col("_robots") == 1), 1.0)
             .when(F.col("_mozilla") == 1, 0.0))
    return f.select(
        "site", "remote_addr", "requests",
        F.log1p(n).alias("log_requests"),
        (F.col("_paths") / n).alias("path_diversity"),
        (F.col("_err") / n).alias("error_share"),
        (F.col("_head") / n).alias("head_share"),
        (F.col("_noref") / n).alias("no_referer_share"),
        (F.col("_night") / n).alias("night_share"),
        F.log1p(F.coalesce(F.col("_bytes"), F.lit(0)) / n).alias("log_bytes_per_request"),
        F.log1p(F.coalesce(F.col("_span"), F.lit(0.0)) / n).alias("log_seconds_per_request"),
        F.col("agents").cast("double").alias("agents"),
        (F.coalesce(F.col("_days"), F.lit(0)) / F.col("_site_days")).alias("active_days_share"),
        (F.col("_static") / n).alias("static_share"),
        (F.col("_query") / n).alias("query_share"),
        (F.coalesce(F.col("_peak"), F.lit(0)) / n).alias("peak_minute_share"),
        label.alias("weak_label"))


def train_robot_model(features: DataFrame, max_iter: int = 50):
    """Fit scaler + logistic regression on the weakly labelled addresses."""
    labelled = features.filter(F.col("weak_label").isNotNull())
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="weak_label", maxIter=max_iter,
                           regParam=0.01, probabilityCol="_prob", rawPredictionCol="_rawp",
                           predictionCol="_pred"),
    ])
    return pipe.fit(labelled)


def score_addresses(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "site", "remote_addr", "requests", *BEHAVIOUR_FEATURES, "weak_label",
        vector_to_array("_prob")[1].alias("robot_score"),
        (vector_to_array("_prob")[1] >= 0.5).alias("is_robot"))


def bot_address_classifier(log: DataFrame) -> DataFrame:
    """Score every client address per site: ``robot_score`` is the model's
    probability that the address behaves like a robot; ``weak_label`` shows
    the label it was trained with (NULL where unlabelled)."""
    features = address_features(log).checkpoint()
    return score_addresses(train_robot_model(features), features)


# --------------------------------------------------------------------------
# Forecast

def daily_series(log: DataFrame) -> DataFrame:
    """Requests per site and UTC day over every calendar day of its span
    (0 on days without rows)."""
    daily = (log.filter(F.col("time").isNotNull())
             .groupBy("site", utc_day("time").alias("day")).agg(F.count(F.lit(1)).alias("requests")))
    span = daily.groupBy("site").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    cal = span.select("site", F.explode(F.sequence("lo", "hi")).alias("day"))
    return (cal.join(daily, ["site", "day"], "left")
            .select("site", "day", F.coalesce("requests", F.lit(0)).cast("double").alias("requests")))


FORECAST_METHODS = ("flat", "weekday", "trend_weekday")
BACKTEST_FOLDS = 4
SIMPLER_MARGIN = 0.05
FORECAST_SCHEMA = ("site string, day date, h int, forecast_requests double, lower double, "
                   "upper double, method string, backtest_mae double")


def _fit(y: np.ndarray, dow: np.ndarray, method: str, horizon: int, fit_days: int,
         start_dow: int) -> tuple[np.ndarray, float]:
    """Forecast ``horizon`` values after ``y`` and the residual sigma."""
    y = y[-fit_days:]
    dow = dow[-fit_days:]
    x = np.arange(-len(y) + 1, 1, dtype=float)
    fut_dow = (start_dow + np.arange(1, horizon + 1)) % 7
    mean = y.mean() if len(y) else 0.0
    if method == "flat":
        tail = y[-28:]
        level = tail.mean() if len(tail) else 0.0
        fitted = np.full(len(y), level)
        return np.full(horizon, level), float(np.std(y[-28:] - fitted[-28:])) if len(y) else 0.0
    factor = np.ones(7)
    for d in range(7):
        sel = y[dow == d]
        if len(sel) and mean > 0:
            factor[d] = sel.mean() / mean
    adj = np.where(factor[dow] > 0, y / np.where(factor[dow] > 0, factor[dow], 1), 0.0)
    if method == "trend_weekday" and len(y) > 1:
        slope, intercept = np.polyfit(x, adj, 1)
    else:
        slope, intercept = 0.0, adj.mean() if len(adj) else 0.0
    fitted = (intercept + slope * x) * factor[dow]
    fc = np.maximum(0.0, (intercept + slope * np.arange(1, horizon + 1)) * factor[fut_dow])
    return fc, float(np.std(y - fitted)) if len(y) else 0.0


def _forecast_site(pdf: pd.DataFrame, horizon: int, fit_days: int) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    y = pdf["requests"].to_numpy(dtype=float)
    days = pd.to_datetime(pdf["day"])
    dow = days.dt.dayofweek.to_numpy()
    best, best_err = "flat", None
    for m in FORECAST_METHODS:
        errs = []
        for k in range(1, BACKTEST_FOLDS + 1):
            cut = len(y) - k * horizon
            if cut < horizon:
                break
            fc, _ = _fit(y[:cut], dow[:cut], m, horizon, fit_days, int(dow[cut - 1]))
            errs.append(float(np.abs(fc - y[cut:cut + horizon]).mean()))
        if not errs:
            continue
        err = float(np.mean(errs))
        # A more complex method must win clearly to replace a simpler one.
        if best_err is None or err < best_err * (1 - SIMPLER_MARGIN):
            best, best_err = m, err
    fc, sigma = _fit(y, dow, best, horizon, fit_days, int(dow[-1]))
    last = days.iloc[-1]
    return pd.DataFrame({
        "site": pdf["site"].iloc[0],
        "day": [(last + pd.Timedelta(days=h)).date() for h in range(1, horizon + 1)],
        "h": np.arange(1, horizon + 1, dtype="int32"),
        "forecast_requests": fc,
        "lower": np.maximum(0.0, fc - 1.96 * sigma),
        "upper": fc + 1.96 * sigma,
        "method": best,
        "backtest_mae": best_err if best_err is not None else np.nan,
    })


def forecast_best(series: DataFrame, horizon: int = 14, fit_days: int = 56) -> DataFrame:
    """Per site, backtest each method over ``BACKTEST_FOLDS`` rolling
    windows of ``horizon`` days at the end of its series, keep the simplest
    method unless a more complex one lowers the mean absolute error by more
    than ``SIMPLER_MARGIN``, and forecast ``horizon`` days with it (95 % band
    from the fit residuals).

    Methods: ``flat`` (mean of the last 28 days), ``weekday`` (weekday
    profile times the mean level), ``trend_weekday`` (least-squares line on
    the weekday-adjusted series times the profile), all fitted on the last
    ``fit_days`` days. One site's series - one row per calendar day, so its
    size is set by the time span, not the traffic - is fitted in one task.
    """
    ship_package(series.sparkSession)
    return series.groupBy("site").applyInPandas(
        lambda pdf: _forecast_site(pdf, horizon, fit_days), FORECAST_SCHEMA)


def daily_traffic_forecast(log: DataFrame, horizon: int = 14) -> DataFrame:
    """``site, day, h, forecast_requests, lower, upper, method, backtest_mae``
    for the ``horizon`` days after each site's last day."""
    return forecast_best(daily_series(log), horizon)


def run_bot_address_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return bot_address_classifier(read_log_snapshot(spark, folder))


def run_daily_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return daily_traffic_forecast(read_log_snapshot(spark, folder))
