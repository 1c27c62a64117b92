from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from accesslens.plans import models as mo
from accesslens.sources.tables import read_log_snapshot


def test_classifier_held_out_auc(spark, sf001):
    feats = mo.address_features(read_log_snapshot(spark, sf001)).cache()
    fold = F.pmod(F.xxhash64("site", "remote_addr"), F.lit(5))
    train = feats.filter(fold != 0)
    test = feats.filter((fold == 0) & F.col("weak_label").isNotNull())
    model = mo.train_robot_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="_rawp", labelCol="weak_label").evaluate(scored)
    # Behaviour alone separates the weak labels well above chance (0.5).
    assert auc > 0.70, auc
    out = mo.score_addresses(model, feats)
    assert out.count() == feats.count()
    assert out.filter("robot_score < 0 OR robot_score > 1").count() == 0


def test_forecast_beats_flat_mean_on_held_out_days(spark, sf001):
    series = mo.daily_series(read_log_snapshot(spark, sf001)).cache()
    last = series.groupBy("site").agg(F.max("day").alias("last"))
    s = series.join(last, "site")
    history = s.filter(F.col("day") <= F.date_sub("last", 14)).drop("last")
    held = s.filter(F.col("day") > F.date_sub("last", 14)).select("site", "day", "requests")
    fc = mo.forecast_best(history, horizon=14)
    joined = held.join(fc, ["site", "day"])
    assert joined.count() == held.count()
    model_err = joined.agg(F.avg(F.abs(F.col("forecast_requests") - F.col("requests")))).first()[0]
    recent = (history.join(history.groupBy("site").agg(F.max("day").alias("hi")), "site")
              .filter(F.col("day") > F.date_sub("hi", 28)).groupBy("site")
              .agg(F.avg("requests").alias("flat")))
    flat_err = (held.join(recent, "site")
                .agg(F.avg(F.abs(F.col("flat") - F.col("requests")))).first()[0])
    assert model_err <= flat_err * 1.05, (model_err, flat_err)
    inside = joined.filter((F.col("requests") >= F.col("lower")) & (F.col("requests") <= F.col("upper")))
    assert inside.count() >= 0.8 * joined.count()
