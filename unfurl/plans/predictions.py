"""Learned suggestions: a license for unlicensed packages, and the risk of
poor call quality per conversation.

Both models are trained and applied as Spark jobs over the whole tables:
the license model is a table of label frequencies built with aggregations,
and the call-quality model is a Spark ML logistic regression over features
computed with higher-order functions on the parsed records.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.text import split_token
from unfurl.functions.variant import varray, vget, vnumber
from unfurl.operators.lineage import materialize
from unfurl.plans.conversations import conversations, parsed
from unfurl.plans.sbom import document_packages
from unfurl.sources.tables import read_table

# ---------------------------------------------------------------- licenses

UNKNOWN_LICENSES = ("NOASSERTION",)


def package_elements(documents: DataFrame) -> DataFrame:
    """Package elements with a name: name, manager, version and license."""
    pk = document_packages(documents, ("name", "versionInfo", "licenseConcluded")).where(F.col("name").isNotNull())
    return pk.select(F.col("name").alias("package_name"),
                     split_token("name", ":", 0).alias("manager"),
                     F.col("versionInfo").alias("version"),
                     F.col("licenseConcluded").alias("license"))


def _labelled(elements: DataFrame) -> DataFrame:
    lic = F.col("license")
    return elements.where(lic.isNotNull() & ~lic.isin(*UNKNOWN_LICENSES))


def _most_frequent(examples: DataFrame, key: str) -> DataFrame:
    """Most frequent license per key; ties go to the smaller license text."""
    counts = examples.groupBy(key, "license").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("neg"), "license")).alias("b"))
    return best.select(key, F.col("b.license").alias(f"by_{key}"))


def fit_license_model(examples: DataFrame) -> dict[str, DataFrame | Column]:
    """Back-off frequency model: the most frequent license of the same package
    name, else of the same manager, else overall."""
    overall = examples.groupBy("license").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), F.col("license")).limit(1).select("license")
    return {"package_name": _most_frequent(examples, "package_name"),
            "manager": _most_frequent(examples, "manager"),
            "overall": overall.scalar()}


def predict_license(model: dict, rows: DataFrame) -> DataFrame:
    """Add ``predicted_license`` to rows with ``package_name`` and ``manager``."""
    out = rows.join(model["package_name"], "package_name", "left").join(model["manager"], "manager", "left")
    return out.withColumn("predicted_license",
                          F.coalesce("by_package_name", "by_manager", model["overall"])) \
        .drop("by_package_name", "by_manager")


def suggest_licenses(documents: DataFrame) -> DataFrame:
    """A license for each package name listed at least once without one."""
    elements = package_elements(documents)
    model = fit_license_model(_labelled(elements))
    lic = F.col("license")
    missing = elements.where(lic.isNull() | lic.isin(*UNKNOWN_LICENSES)) \
        .select("package_name", "manager").distinct()
    return predict_license(model, missing).select("package_name", "predicted_license")


def suggest_licenses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """A suggested license for every package listed without one."""
    return suggest_licenses(read_table(spark, root, "sbom_documents"))


# ---------------------------------------------------------------- call quality

FEATURES = ["n_participants", "n_sessions", "n_media_stats", "invalid_packets", "has_invalid",
            "n_codecs", "n_pcmu", "n_opus", "n_segments", "n_metrics", "inbound"]
LOW_MOS = 3.5


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def conversation_features(events: DataFrame) -> DataFrame:
    """One row per conversation id (its latest delivery) with numeric features
    and ``mos`` (NULL when the record has no numeric score)."""
    convs = conversations(parsed(events), "event_seq", "received_at")
    parts = F.coalesce(varray("conv", "$.participants"), F.array())
    sessions = F.flatten(F.transform(parts, lambda p: F.coalesce(varray(p, "$.sessions"), F.array())))
    stats = F.flatten(F.transform(sessions, lambda s: F.coalesce(varray(s, "$.media_endpoint_stats"), F.array())))
    codecs = F.flatten(F.transform(stats, lambda m: F.coalesce(vget(m, "$.codecs", "array<string>"), F.array())))
    invalid = F.transform(stats, lambda m: vget(m, "$.invalid_packets", "double"))
    rows = convs.select(
        "received_at", "event_seq", "position",
        vget("conv", "$.conversation_id", "string").alias("conversation_id"),
        vnumber("conv", "$.media_stats_min_conversation_mos").alias("mos"),
        F.size(parts).cast("double").alias("n_participants"),
        F.size(sessions).cast("double").alias("n_sessions"),
        F.size(stats).cast("double").alias("n_media_stats"),
        _sum(invalid).alias("invalid_packets"),
        F.exists(invalid, lambda x: x.isNotNull()).cast("double").alias("has_invalid"),
        F.size(codecs).cast("double").alias("n_codecs"),
        F.size(F.filter(codecs, lambda c: c == "audio/PCMU")).cast("double").alias("n_pcmu"),
        F.size(F.filter(codecs, lambda c: c == "audio/opus")).cast("double").alias("n_opus"),
        _sum(F.transform(sessions, lambda s: F.array_size(varray(s, "$.segments")).cast("double"))).alias("n_segments"),
        _sum(F.transform(sessions, lambda s: F.array_size(varray(s, "$.metrics")).cast("double"))).alias("n_metrics"),
        (F.lower(vget("conv", "$.originating_direction", "string")) == "inbound").cast("double").alias("inbound"),
    ).where(F.col("conversation_id").isNotNull())
    latest = rows.groupBy("conversation_id").agg(
        F.max(F.struct("received_at", "event_seq", "position", "mos", *FEATURES)).alias("x"))
    return latest.select("conversation_id", "x.mos", *[F.coalesce(F.col(f"x.{f}"), F.lit(0.0)).alias(f)
                                                       for f in FEATURES])


def fit_call_quality(features: DataFrame) -> PipelineModel:
    """Logistic regression of ``mos < 3.5`` on the conversation features."""
    labelled = features.where(F.col("mos").isNotNull()) \
        .withColumn("label", (F.col("mos") < LOW_MOS).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=30, regParam=0.01, tol=1e-4),
    ])
    return pipeline.fit(labelled)


def score_call_quality(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``p_low``: the model's probability that the call quality is poor."""
    scored = model.transform(features)
    return scored.select("conversation_id", vector_to_array("probability")[1].alias("p_low"))


def call_quality_risk(events: DataFrame) -> DataFrame:
    """``p_low`` for every conversation, from a model fitted on those with a score.

    The features are checkpointed once: fitting reads them on every solver
    iteration, and the checkpoint keeps the partitioning adaptive execution
    chose for them.
    """
    features = materialize(conversation_features(events))
    if features.where(F.col("mos").isNotNull()).limit(1).count() == 0:
        # nothing to learn from: every conversation gets the uninformative 0.5
        return features.select("conversation_id", F.lit(0.5).alias("p_low"))
    return score_call_quality(fit_call_quality(features), features)


def call_quality_risk_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Risk of poor call quality for every conversation."""
    return call_quality_risk(read_table(spark, root, "interaction_events"))
