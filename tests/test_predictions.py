import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from unfurl.plans import predictions


def _split(df, key, test=True):
    bucket = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 2), 16, 10).cast("int")
    return df.where(bucket < 51) if test else df.where(bucket >= 51)


def test_license_model_on_held_out_elements(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/sbom_documents.parquet")
    el = predictions.package_elements(docs).withColumn("rid", F.monotonically_increasing_id())
    labelled = predictions._labelled(el).cache()
    train, test = _split(labelled, "rid", False), _split(labelled, "rid", True)
    model = predictions.fit_license_model(train)
    scored = predictions.predict_license(model, test)
    acc = scored.agg(F.avg((F.col("predicted_license") == F.col("license")).cast("double"))).first()[0]
    top = train.groupBy("license").count().orderBy(F.desc("count")).first()["license"]
    base = test.agg(F.avg((F.col("license") == top).cast("double"))).first()[0]
    assert acc >= 0.8 and acc > base


def test_license_suggestions_use_known_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/sbom_documents.parquet")
    out = predictions.suggest_licenses(docs)
    labels = {r[0] for r in predictions._labelled(predictions.package_elements(docs)).select("license").distinct().collect()}
    rows = out.collect()
    assert rows and all(r.predicted_license in labels for r in rows)
    assert len({r.package_name for r in rows}) == len(rows)


def test_call_quality_on_held_out_conversations(spark, sf001):
    events = spark.read.parquet(f"{sf001}/interaction_events.parquet")
    feats = predictions.conversation_features(events).cache()
    labelled = feats.where(F.col("mos").isNotNull()).withColumn("label", (F.col("mos") < 3.5).cast("double"))
    train, test = _split(labelled, "conversation_id", False), _split(labelled, "conversation_id", True)
    model = predictions.fit_call_quality(train)
    scored = predictions.score_call_quality(model, test).join(test.select("conversation_id", "label"), "conversation_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(scored)
    pdf = scored.toPandas()
    base = train.agg(F.avg("label")).first()[0]
    eps = 1e-9

    def logloss(p):
        return -sum(y * math.log(max(q, eps)) + (1 - y) * math.log(max(1 - q, eps)) for y, q in zip(pdf.label, p)) / len(pdf)

    assert auc >= 0.6
    assert logloss(pdf.p_low) <= logloss([base] * len(pdf))
    assert all(0.0 <= p <= 1.0 for p in pdf.p_low)


def test_call_quality_without_any_score(spark):
    # made-up payloads for the test: conversations without a quality score
    events = spark.createDataFrame(
        [(1, '{"data": [{"conversation_id": "c1", "participants": []}]}'),
         (2, '{"data": [{"conversation_id": "c2"}]}')], "event_seq long, payload string") \
        .withColumn("received_at", F.current_timestamp()).withColumn("topic", F.lit("t"))
    rows = predictions.call_quality_risk(events).collect()
    assert sorted((r.conversation_id, r.p_low) for r in rows) == [("c1", 0.5), ("c2", 0.5)]
