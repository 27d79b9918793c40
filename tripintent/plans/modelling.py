"""Model jobs: build the training matrix, train and save models, score a day and check them.

Training reads the bundle features of every anchor day in the 45 days up to the run day, built in
one multi-day job, joined to weak labels from reviews. The training matrix and fitted models are
stored under the shared checkpoint folder and reused by later jobs of the same application, as long as
the input files stay the same.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.operators import evaluation, features, labels, model, scoring
from tripintent.plans import daily
from tripintent.sources import storage
from tripintent.sources.storage import stored
from tripintent.sources.tables import SCHEMAS, Tables, table_path

TRAINING_DAYS = 45

log = logging.getLogger(__name__)

_stored: dict[tuple, str] = {}


def _key(spark: SparkSession, base: str, day: date, what: str) -> tuple:
    """Names something derived from the tables under ``base`` as they are now."""
    paths = [table_path(base, name) for name in sorted(SCHEMAS)]
    versions = tuple(storage.version(spark, p) for p in paths if storage.exists(spark, p))
    return spark.sparkContext.applicationId, base, day, what, versions


def training_labels(tables: Tables) -> DataFrame:
    """One label per session from the tag and text rules; sessions with both labels are dropped."""
    reviews = labels.reviews_to_sessions(tables.reviews, tables.stays, tables.order_events)
    rows = labels.label_from_tags(reviews).unionByName(labels.label_from_text(reviews))
    conflicts = labels.label_conflicts(rows).select("session_id")
    return rows.join(conflicts, "session_id", "left_anti").select("session_id", "label").distinct()


def training_bundles(tables: Tables, day: date) -> DataFrame:
    """The 166 bundle features of labelled anchors over the training days, with their label.

    Stored once per state of the input tables and read again by later jobs.
    """
    spark = tables.spark
    key = _key(spark, tables.base, day, "training bundles")
    if key not in _stored:
        links = daily.session_links(tables, spec.days_before(day, TRAINING_DAYS - 1), day)
        label = stored(training_labels(tables))
        # Only labelled anchors are trained on, so only their links and bundles are built.
        links = stored(links.join(label, "session_id", "left_semi"))
        path = storage.new_folder(spark, "training-bundles")
        daily.bundle_features(tables, spec.days_before(day, TRAINING_DAYS - 1), day, links=links) \
            .join(label, "session_id").write.parquet(path)
        _stored[key] = path
    return spark.read.parquet(_stored[key])


def training_data(tables: Tables, day: date) -> DataFrame:
    """Model inputs of labelled anchors over the training days, split into train, tune and test."""
    key = _key(tables.spark, tables.base, day, "training data")
    if key not in _stored:
        path = storage.new_folder(tables.spark, "training-data")
        model.split_sessions(features.derive_model_features(training_bundles(tables, day))).write.parquet(path)
        _stored[key] = path
    return tables.spark.read.parquet(_stored[key])


def train_and_save(spark: SparkSession, base: str, day: date, preset: model.BoostedPreset) -> model.IntentModel:
    """Trains and saves a model, after logging how many rows each class has."""
    data = training_data(Tables(spark, base), day)
    for r in model.class_counts(data).orderBy("split", "label").collect():
        log.info("training %s: split %s, label %s: %s rows", preset.name, r["split"], r["label"], r["rows"])
    fitted = model.train(data, preset)
    path = storage.new_folder(spark, f"model-{preset.name}")
    fitted.save(path)
    _stored[_key(spark, base, day, preset.name)] = path
    return fitted


def trained_model(spark: SparkSession, base: str, day: date, preset: model.BoostedPreset) -> model.IntentModel:
    """The saved model for these inputs, trained and saved on first use."""
    key = _key(spark, base, day, preset.name)
    if key not in _stored:
        train_and_save(spark, base, day, preset)
    return model.IntentModel.load(spark, _stored[key])


def train_and_report(spark: SparkSession, base: str, day: date, preset: model.BoostedPreset) -> DataFrame:
    """Trains, saves and reports a model: per evaluated split, rows, AUC, log loss, accuracy and threshold."""
    fitted = train_and_save(spark, base, day, preset)
    return model.split_report(fitted, training_data(Tables(spark, base), day))


def publish_blend(spark: SparkSession, base: str, day: date, path: str) -> model.BlendedModel:
    """Chooses the blend of main model and challenger on the tuning split, saves it and loads the copy."""
    tune = training_data(Tables(spark, base), day).where("split = 'tune'")
    blend = model.BlendedModel.choose(trained_model(spark, base, day, model.MAIN),
                                      trained_model(spark, base, day, model.CHALLENGER), tune)
    blend.save(path)
    return model.BlendedModel.load(spark, path)


def score_day(spark: SparkSession, tables: Tables, fitted: model.IntentModel, day: date, table_path: str) -> DataFrame:
    """Daily job: scores the day's anchors, spreads each probability to its linked sessions and stores them."""
    links = daily.session_links(tables, day, day)
    anchors = fitted.score(daily.model_inputs(tables, day, day, links))
    scores = scoring.propagate_scores(links, anchors.select("session_id", F.col("intention_prob").alias("p")),
                                      fitted.threshold, day)
    return scoring.write_session_scores(spark, scores, table_path, day)


def model_roundtrip(spark: SparkSession, base: str, day: date) -> DataFrame:
    """Scores the day's anchors with a model in memory and reloaded from storage in a new session."""
    tables = Tables(spark, base)
    fitted = trained_model(spark, base, day, model.MAIN)
    path = storage.new_folder(spark, "model-roundtrip")
    fitted.save(path)
    inputs = stored(daily.model_inputs(tables, day, day))
    # Columns in another order must be matched by name.
    shuffled = inputs.select(*reversed(inputs.columns))
    before = fitted.score(inputs).select("session_id", F.col("intention_prob").alias("prob_before"),
                                         F.col("intention").alias("label_before"))
    other = spark.newSession()
    reloaded = model.IntentModel.load(other, path)
    after = reloaded.score(shuffled).select("session_id", F.col("intention_prob").alias("prob_after"),
                                            F.col("intention").alias("label_after"))
    j = before.join(after, "session_id")
    same = (F.col("prob_before") == F.col("prob_after")) & (F.col("label_before") == F.col("label_after"))
    return j.select("session_id", "prob_before", "prob_after", same.cast("int").alias("same"))


def survey_validation(spark: SparkSession, base: str, day: date) -> DataFrame:
    """Checks the main model, the challenger and their best blend against interview answers.

    Every answered session counts, however old, and is scored once, on its last day of browsing.
    """
    tables = Tables(spark, base)
    blend = publish_blend(spark, base, day, storage.new_folder(spark, "blend"))
    answers = (tables.survey_answers.where((F.col("survey_type") == "interview") & F.col("survey_intention").isNotNull())
               .select("session_id", F.col("survey_intention").alias("label")).distinct())
    browsed = tables.page_views.join(answers.select("session_id").distinct(), "session_id", "left_semi")
    span = browsed.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = span["first"] or day, span["last"] or day
    # Only answered anchors are scored, so only their links and bundles are built.
    links = stored(daily.session_links(tables, first, last).join(answers, "session_id", "left_semi"))
    inputs = daily.model_inputs(tables, first, last, links)
    found = stored(inputs.join(answers, "session_id"))
    last = found.groupBy("session_id", "label").agg(F.max("day").alias("day"))
    answered = stored(found.join(last, ["session_id", "label", "day"]))
    scored = stored(blend.score(answered))
    classes = {"main": (F.col("main") >= blend.main.threshold).cast("int"),
               "challenger": (F.col("challenger") >= blend.challenger.threshold).cast("int"),
               "blend": F.col("predicted")}
    reports = [evaluation.class_report(scored, pred).where(F.col("class").isin("0", "1"))
               .select(F.lit(name).alias("model"), "class", "precision", "recall", "f1", "support")
               for name, pred in classes.items()]
    return reduce(DataFrame.unionByName, reports)
