"""Delay-model jobs: rebalancing, splitting, indexing, fitting, tuning and scoring.

All jobs draw their random numbers from the scanned flight records (seed 36 for the
rebalancing sample, 5043 for the split), before any filter, so every job sees the
same sample and split whichever rows it drops later, and the tuned model is fitted
once per session and set of flights.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.columns import at_least
from wayfarer.operators import classify, evaluation, features
from wayfarer.operators import flights as flight_ops
from wayfarer.operators.clustering import load_model, save_model
from wayfarer.operators.sampling import stratified_sample, with_draws, with_split
from wayfarer.plans.models import fitted
from wayfarer.schemas import FLIGHT_SCHEMA
from wayfarer.session import run_dir
from wayfarer.sources.tables import read_flights, write_table

SAMPLE_SEED = 36
SPLIT_SEED = 5043
FRACTIONS = {0.0: 0.13, 1.0: 1.0}
TRAIN_SHARE = 0.7
DELAYED_AT = 15.0
COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]


def rebalanced(flights: DataFrame) -> DataFrame:
    """Every delayed flight and a 13% share of the others; rows without a delay drop out."""
    drawn = with_draws(flights, _u_sample=SAMPLE_SEED, _u_split=SPLIT_SEED)
    tagged = drawn.withColumn("delayed", at_least("depdelay", DELAYED_AT))
    return stratified_sample(tagged, "delayed", FRACTIONS, draw="_u_sample")


def split_sample(flights: DataFrame) -> DataFrame:
    return with_split(rebalanced(flights), TRAIN_SHARE, draw="_u_split")


def model_frame(flights: DataFrame) -> DataFrame:
    return features.model_rows(flight_ops.with_route_key(split_sample(flights)))


def stratified_delay_sample(spark: SparkSession, folder: str) -> DataFrame:
    return rebalanced(read_flights(spark, folder)).select(*COLUMNS, "delayed")


def sampled_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return flight_ops.class_balance(rebalanced(read_flights(spark, folder)), "delayed")


def delay_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_sample(read_flights(spark, folder)).select("_id", "delayed", "split")


def index_flight_categories(spark: SparkSession, folder: str) -> DataFrame:
    return features.category_dictionary(flight_ops.with_route_key(read_flights(spark, folder)))


def flight_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    flights = flight_ops.with_route_key(read_flights(spark, folder))
    return features.feature_vectors(flights, flights)


def _train_test(flights: DataFrame):
    rows = model_frame(flights)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def fit_delay_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A single forest of 20 trees of depth 5 on the training split, scored on the test split."""
    train, test = _train_test(read_flights(spark, folder))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        largest = features.largest_category_count(train)
        bins = max(32, largest + 1)
        model = classify.delay_pipeline(classify.forest(numTrees=20, maxDepth=5, maxBins=bins)).fit(train)
        n_train = train.count()
    finally:
        train.unpersist()
    auc = evaluation.area_under_roc(classify.score(model, test), score="probability").first()["auc"]
    return spark.createDataFrame([(int(n_train), 20, 5, int(bins), auc)],
                                 "n_train long, num_trees int, max_depth int, max_bins int, test_auc double")


def tuned_search_on(spark: SparkSession, flights: DataFrame) -> classify.Search:
    """The cross-validated search on the training split of ``flights``, fitted once for the same rows."""
    def fit():
        train, _ = _train_test(flights)
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return classify.cross_validate(train, features.largest_category_count(train))
        finally:
            train.unpersist()
    return fitted(flights, ("delay-search",), fit)


def tuned_search(spark: SparkSession, folder: str) -> classify.Search:
    return tuned_search_on(spark, read_flights(spark, folder))


def cross_validate_delay_forest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.createDataFrame(tuned_search(spark, folder).rows(), classify.SEARCH_SCHEMA)


def best_forest_params(spark: SparkSession, folder: str) -> DataFrame:
    return spark.createDataFrame([tuned_search(spark, folder).best()], classify.SEARCH_SCHEMA)


def forest_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    return classify.feature_importances(spark, tuned_search(spark, folder).best_model)


def predict_flight_delays(spark: SparkSession, folder: str) -> DataFrame:
    _, test = _train_test(read_flights(spark, folder))
    scored = classify.score(tuned_search(spark, folder).best_model, test)
    return scored.select("_id", "label", "probability", "prediction")


def score_with_saved_model(spark: SparkSession, model_path: str, flights: DataFrame) -> DataFrame:
    """Reload a saved delay model and score every flight a vector can be built for."""
    from pyspark.ml import PipelineModel

    model = load_model(model_path, PipelineModel)
    rows = features.model_rows(flight_ops.with_route_key(flights))
    return classify.score(model, rows).select("_id", "probability", "prediction")


def score_flights_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_dir(spark, 'delay-model')}/model"
    save_model(tuned_search(spark, folder).best_model, path)
    return score_with_saved_model(spark, path, read_flights(spark, folder))


TRAINING_SCHEMA = ("n_test long, max_bins int, max_depth int, num_trees int, impurity string, auc double, "
                   "tp double, tn double, fp double, fn double, precision double, recall double, "
                   "f_measure double, accuracy double")


def delay_model_training(spark: SparkSession, flights: DataFrame, out: str) -> DataFrame:
    """Profile, rebalance, split, tune, evaluate and save the delay model.

    ``flights`` is the table as scanned; rows without a delay, distance or elapsed
    time take no part in the model. Reports land below ``out``: the top delayed
    routes, a column summary, class counts before and after rebalancing, the search
    grid, the best grid point and the feature importances. The tuned model is saved
    to ``out/model``.
    """
    usable = features.model_rows(flights.filter(F.col("depdelay").isNotNull()))
    write_table(flight_ops.top_delayed_routes(flights), f"{out}/top_delayed_routes")
    write_table(flight_ops.describe_columns(flights, ["dist", "depdelay", "arrdelay", "crselapsedtime"]),
                f"{out}/column_summary")
    write_table(flight_ops.class_balance(flight_ops.delay_bucket(usable), "delayed"), f"{out}/classes_before")
    write_table(flight_ops.class_balance(features.model_rows(rebalanced(flights)), "delayed"),
                f"{out}/classes_after")
    search = tuned_search_on(spark, flights)
    write_table(spark.createDataFrame(search.rows(), classify.SEARCH_SCHEMA), f"{out}/search")
    best = search.best()
    write_table(spark.createDataFrame([best], classify.SEARCH_SCHEMA), f"{out}/best_params")
    write_table(classify.feature_importances(spark, search.best_model), f"{out}/feature_importances")
    save_model(search.best_model, f"{out}/model")
    _, test = _train_test(flights)
    test = classify.score(search.best_model, test).select("label", "probability", "prediction")
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        auc = evaluation.area_under_roc(test, score="probability").first()["auc"]
        cells = evaluation.confusion_fractions(test, positive=0.0)
        c = cells.first()
        m = evaluation.metrics_from_cells(cells).first()
        n_test = test.count()
    finally:
        test.unpersist()
    row = (int(n_test), *best[:4], auc, c["tp"], c["tn"], c["fp"], c["fn"],
           m["precision"], m["recall"], m["f_measure"], m["accuracy"])
    write_table(spark.createDataFrame([row], TRAINING_SCHEMA), f"{out}/evaluation")
    return spark.read.parquet(f"{out}/evaluation")


def flight_delay_model_training(spark: SparkSession, folder: str) -> DataFrame:
    return delay_model_training(spark, read_flights(spark, folder), run_dir(spark, "delay-model-training"))


def delay_forest_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows, late ones and area under ROC of the tuned forest for each carrier as written.

    Shows which carriers the model serves badly. A null carrier is a group of its own.
    """
    _, test = _train_test(read_flights(spark, folder))
    scored = classify.score(tuned_search(spark, folder).best_model, test)
    each = evaluation.area_under_roc(scored, score="probability", by=("carrier",))
    return each.select("carrier", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), F.col("n_pos").alias("n_late"),
                       "auc")


BACKTEST_FROM = date(2026, 3, 1)


def dated(flights: DataFrame) -> DataFrame:
    """Flights with ``day``, the date in the third part of their record id; null if there is none."""
    part = F.get(F.split("_id", "_"), 2)
    day = F.when(part.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), part.try_cast("date"))
    return flights.withColumn("day", day)


def threshold_curve(scored: DataFrame, thresholds: Sequence[int] = range(0, 100, 10)) -> DataFrame:
    """Alerts and hits of ``probability`` against ``label`` at each threshold in percent, from one pass."""
    late = F.col("label") == 1.0
    flags = {t: F.col("probability") >= t / 100 for t in thresholds}
    counts = scored.agg(
        F.count("*").alias("n_test"), F.count_if(late).alias("n_late"),
        F.array(*[F.struct(F.lit(t).alias("threshold_pct"), F.count_if(f).alias("flagged"),
                           F.count_if(f & late).alias("caught")) for t, f in flags.items()]).alias("at"))
    return counts.select("n_test", "n_late", F.inline("at")).select(
        "threshold_pct", "n_test", "n_late", "flagged", "caught",
        F.try_divide("caught", "flagged").alias("precision"), F.try_divide("caught", "n_late").alias("recall"))


def backtest(spark: SparkSession, flights: DataFrame, split_at: date = BACKTEST_FROM) -> DataFrame:
    """Tune the delay model on flights before a day and see how alerts would do on all later ones.

    Unlike a random split this keeps the future out of the training, and the scored flights are
    not rebalanced, so precision is what an alert would have in use.
    """
    known = F.col("day").isNotNull() & F.col("depdelay").isNotNull()
    before = dated(rebalanced(flights)).filter(known & (F.col("day") < F.lit(split_at)))
    after = dated(flights).filter(known & (F.col("day") >= F.lit(split_at)))

    def fit():
        train = features.model_rows(flight_ops.with_route_key(before)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return classify.cross_validate(train, features.largest_category_count(train))
        finally:
            train.unpersist()
    model = fitted(flights, ("delay-backtest", split_at), fit).best_model
    return threshold_curve(classify.score(model, features.model_rows(flight_ops.with_route_key(after))))


def delay_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest(spark, read_flights(spark, folder)).orderBy("threshold_pct")
