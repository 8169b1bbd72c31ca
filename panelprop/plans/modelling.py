"""Modelling jobs on the gold training table: preprocessing, classifiers,
cross-validation, learning curves and attributions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.functions.random import uniform
from panelprop.functions.text import clean_category
from panelprop.operators import metrics as m
from panelprop.operators import models as mdl
from panelprop.operators.preprocess import (
    FeatureMatrixModel,
    category_levels,
    exact_medians,
    fit_feature_matrix,
    fit_standardizer,
    group_medians,
    modes,
    numeric_columns,
)
from panelprop.operators.sampling import stratified_folds
from panelprop.plans import settings as s
from panelprop.plans.gold import GOLD_TRAINING_TABLE_SQL, build_gold_training
from panelprop.session import run_folder, shared_root
from panelprop.sources.tables import overwrite_table, read_table

ID_COLS = [s.CLIENT_KEY, s.PERIOD_COL, "set_type", s.LABEL]
MEMBER_NUMERIC = ["CUSTAGE", "YEARSMEMBER", "TOTPREM", "HHAUA"]
MEMBER_CATEGORICAL = ["EMBRTYP", "SEGMENT"]
LEARNING_FRACTIONS = [0.2, 0.4, 0.6, 0.8, 1.0]
SHAPLEY_LIMIT = 5.0


# -- preprocessing on member snapshots ---------------------------------------

def _member_fit_apply(spark: SparkSession, data_dir: str):
    members = read_table(spark, data_dir, "member_snapshots")
    fit = members.where(F.col("EFF_BEG_DT") < F.lit(s.fit_period_end()))
    return fit, members


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians learned on training-period member rows and the rows they fill."""
    fit, apply = _member_fit_apply(spark, data_dir)
    med = exact_medians(fit, MEMBER_NUMERIC)
    filled = apply.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MEMBER_NUMERIC]).first()
    return spark.createDataFrame(
        [(c, med[c], int(filled[c])) for c in MEMBER_NUMERIC], "column_name string, median double, filled_rows bigint"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, apply = _member_fit_apply(spark, data_dir)
    med = exact_medians(fit, MEMBER_NUMERIC)
    means, stds = fit_standardizer(fit, MEMBER_NUMERIC, med)
    model = FeatureMatrixModel(MEMBER_NUMERIC, [], med, means, stds)
    applied = apply.agg(*[F.avg(model.scaled(c)).alias(c) for c in MEMBER_NUMERIC]).first()
    return spark.createDataFrame(
        [(c, means[c], stds[c], applied[c]) for c in MEMBER_NUMERIC], "column_name string, mean double, std double, apply_mean double"
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, apply = _member_fit_apply(spark, data_dir)
    mode = modes(fit, MEMBER_CATEGORICAL)
    filled = apply.agg(*[F.count_if(clean_category(c).isNull()).alias(c) for c in MEMBER_CATEGORICAL]).first()
    return spark.createDataFrame(
        [(c, mode[c], int(filled[c])) for c in MEMBER_CATEGORICAL], "column_name string, mode string, filled_rows bigint"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, imputed segment levels of all rows and their 0-based position
    among the sorted training levels (NULL when unseen, i.e. all-zero)."""
    fit, apply = _member_fit_apply(spark, data_dir)
    mode, levels = modes(fit, ["SEGMENT"]), category_levels(fit, ["SEGMENT"])
    model = FeatureMatrixModel([], ["SEGMENT"], modes=mode, levels=levels)
    lv = F.array(*[F.lit(x) for x in levels["SEGMENT"]])
    counted = apply.groupBy(model.category("SEGMENT").alias("segment")).agg(F.count(F.lit(1)).alias("rows"))
    pos = F.array_position(lv, F.col("segment"))
    return counted.select("segment", F.when(pos > 0, (pos - 1).cast("int")).alias("level_index"), "rows")


# -- the training matrix -----------------------------------------------------

def fit_gold_preprocessing(gold: DataFrame) -> FeatureMatrixModel:
    numeric = numeric_columns(gold, exclude=ID_COLS)
    return fit_feature_matrix(gold.where(F.col("set_type") == "train"), numeric, s.CATEGORICAL_FEATURES)


def training_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, FeatureMatrixModel]:
    """Gold rows with their feature array (preprocessing fitted on train rows).

    The gold table and the matrix are written once, so model fits and
    evaluations scan files instead of re-running the alignment plan.
    """
    base = out_dir or run_folder(spark, "training_matrix")
    gold = overwrite_table(build_gold_training(spark, data_dir), f"{base}/gold")
    prep = fit_gold_preprocessing(gold)
    matrix = overwrite_table(prep.transform(gold).select(*ID_COLS, "features"), f"{base}/matrix")
    return matrix, prep


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model matrix of the gold table: scaled numerics then one-hot categories."""
    return training_matrix(spark, data_dir)[0].select(s.CLIENT_KEY, s.PERIOD_COL, "set_type", s.LABEL, "features")


def fit_rows(matrix: DataFrame) -> DataFrame:
    """The rows that models are fitted on: train rows with a known outcome."""
    return matrix.where((F.col("set_type") == "train") & F.col(s.LABEL).isin(0, 1))


def fit_and_score_test(spark: SparkSession, data_dir: str, spec: mdl.ClassifierSpec) -> DataFrame:
    matrix, _ = training_matrix(spark, data_dir)
    model = mdl.fit_classifier(spec, fit_rows(matrix))
    test = matrix.where(F.col("set_type") == "test")
    return model.score(test).select(s.CLIENT_KEY, s.PERIOD_COL, s.LABEL, "probability")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic model (C = 1) fitted on train rows, scored on test rows."""
    return fit_and_score_test(spark, data_dir, mdl.logistic_regression())


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score_test(spark, data_dir, mdl.decision_tree())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score_test(spark, data_dir, mdl.random_forest())


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score_test(spark, data_dir, mdl.boosted_trees())


def boosted_trees_leaf_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score_test(spark, data_dir, mdl.boosted_trees_leaf_budget())


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score_test(spark, data_dir, mdl.gaussian_naive_bayes())


def multilayer_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score_test(spark, data_dir, mdl.multilayer_perceptron())


# -- gold-table summaries ----------------------------------------------------

def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = build_gold_training(spark, data_dir).where((F.col("set_type") == "train") & F.col(s.LABEL).isin(0, 1))
    weighted = mdl.class_weights(gold, s.LABEL)
    return weighted.groupBy(s.LABEL).agg(F.count(F.lit(1)).alias("rows"), F.first("weight").alias("weight"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each split (by period label) and label."""
    gold = build_gold_training(spark, data_dir).where(F.col("set_type").isin("train", "test"))
    return gold.groupBy("set_type", s.LABEL).agg(F.count(F.lit(1)).alias("rows"))


# -- cross-validation and learning curves ------------------------------------

def fold_metrics(scored: DataFrame, group_cols=("fold",)) -> DataFrame:
    """The nine per-fold metrics on held-out rows (y, s)."""
    found = m.score_metrics(m.threshold_table(scored, group_cols), group_cols)
    return found.select(
        *group_cols, "log_loss", "accuracy", "precision", "recall", "f1", "roc_auc",
        F.col("auprc").alias("average_precision"), F.col("auprc_baseline").alias("response_rate"), F.col("auprc_lift").alias("lift"),
    )


@dataclass
class Fold:
    """One cross-validation fold: preprocessed training and held-out rows
    (``features``, label), checkpointed so every candidate reuses them."""

    fold: int
    train: DataFrame
    held: DataFrame


def prepare_folds(gold: DataFrame, k: int = 2, seed: int = s.SEED) -> list[Fold]:
    """Stratified k folds of the labelled train rows; preprocessing is fitted
    on each training part and applied to both parts."""
    shared_root(gold.sparkSession)
    rows = gold.where((F.col("set_type") == "train") & F.col(s.LABEL).isin(0, 1))
    folded = stratified_folds(rows, s.LABEL, k, seed).checkpoint(eager=True)
    numeric = numeric_columns(gold, exclude=ID_COLS)
    out = []
    for f in range(k):
        train = folded.where(F.col("fold") != f)
        held = folded.where(F.col("fold") == f)
        prep = fit_feature_matrix(train, numeric, s.CATEGORICAL_FEATURES)
        t = prep.transform(train).select("features", s.LABEL).checkpoint(eager=True)
        h = prep.transform(held).select("features", s.LABEL).checkpoint(eager=True)
        out.append(Fold(f, t, h))
    return out


def evaluate_on_folds(folds: list[Fold], fit) -> DataFrame:
    """Fit on each training part with ``fit(rows)`` and report the nine
    metrics on the held-out part (never resampled)."""
    parts = []
    for fd in folds:
        model = fit(fd.train)
        scored = model.score(fd.held).select(F.lit(fd.fold).alias("fold"), F.col(s.LABEL).alias("y"), F.col("probability").alias("s"))
        parts.append(m.with_prediction(scored))
    allscored = parts[0]
    for p in parts[1:]:
        allscored = allscored.unionByName(p)
    return fold_metrics(allscored)


def cross_validate_gold(gold: DataFrame, spec: mdl.ClassifierSpec, k: int = 2, seed: int = s.SEED) -> DataFrame:
    """Stratified k-fold cross-validation; preprocessing and the classifier are
    refitted on each training part, and held-out rows are never resampled."""
    return evaluate_on_folds(prepare_folds(gold, k, seed), lambda rows: mdl.fit_classifier(spec, rows))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold stratified cross-validation of the logistic model on gold train rows."""
    base = run_folder(spark, "cross_validate")
    gold = overwrite_table(build_gold_training(spark, data_dir), f"{base}/gold")
    return cross_validate_gold(gold, mdl.logistic_regression())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation ROC AUC per fold as the training rows grow through
    nested random subsets of 20% to 100%."""
    matrix, _ = training_matrix(spark, data_dir)
    rows = fit_rows(matrix)
    shared_root(spark)
    folded = (
        stratified_folds(rows, s.LABEL, 2, s.SEED)
        .withColumn("_u", uniform(s.SEED, "learning_curve", s.CLIENT_KEY, s.PERIOD_COL, "features"))
        .checkpoint(eager=True)
    )
    scored = []
    sizes = []
    for f in range(2):
        held = folded.where(F.col("fold") == f)
        for frac in LEARNING_FRACTIONS:
            train = folded.where((F.col("fold") != f) & (F.col("_u") < F.lit(frac)))
            model = mdl.fit_classifier(mdl.logistic_regression(), train)
            for part, rows_ in (("train", train), ("validation", held)):
                scored.append(
                    model.score(rows_).select(
                        F.lit(f).alias("fold"), F.lit(frac).alias("fraction"), F.lit(part).alias("part"),
                        F.col(s.LABEL).alias("y"), F.col("probability").alias("s"),
                    )
                )
            sizes.append((f, frac))
    allscored = scored[0]
    for p in scored[1:]:
        allscored = allscored.unionByName(p)
    groups = ["fold", "fraction", "part"]
    auc = m.ranking_metrics(m.threshold_table(allscored, groups), groups)
    train_rows = allscored.where(F.col("part") == "train").groupBy("fold", "fraction").agg(F.count(F.lit(1)).alias("train_rows"))
    wide = auc.groupBy("fold", "fraction").agg(
        F.max(F.when(F.col("part") == "train", F.col("roc_auc"))).alias("train_roc_auc"),
        F.max(F.when(F.col("part") == "validation", F.col("roc_auc"))).alias("validation_roc_auc"),
    )
    return train_rows.join(wide, ["fold", "fraction"]).select(
        F.col("fold").cast("int"), F.col("fraction").cast("double"), "train_rows", "train_roc_auc", "validation_roc_auc"
    )


def backtest(gold: DataFrame) -> DataFrame:
    """One row per period of ``gold`` but the first: the logistic model, with its
    preprocessing, fitted on all earlier periods and tested on this one.

    Rows with a label other than 0 or 1 take no part. Metrics are NULL where
    the earlier rows hold one class only.
    """
    rows = gold.where(F.col(s.LABEL).isin(0, 1))
    counts = rows.groupBy(s.PERIOD_COL).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(s.LABEL).cast("long")).alias("positives"))
    periods = counts.orderBy(s.PERIOD_COL).collect()  # one row per period of the calendar
    numeric, out, scored = numeric_columns(gold, exclude=ID_COLS), [], None
    train_rows = train_positives = 0
    for earlier, this in zip(periods, periods[1:]):
        train_rows, train_positives = train_rows + earlier.rows, train_positives + earlier.positives
        out.append((this[s.PERIOD_COL], train_rows, this.rows, this.positives))
        if 0 < train_positives < train_rows:
            train = rows.where(F.col(s.PERIOD_COL) < this[s.PERIOD_COL])
            prep = fit_feature_matrix(train, numeric, s.CATEGORICAL_FEATURES)
            model = mdl.fit_classifier(mdl.logistic_regression(), prep.transform(train))
            tested = model.score(prep.transform(rows.where(F.col(s.PERIOD_COL) == this[s.PERIOD_COL])))
            tested = tested.select(s.PERIOD_COL, F.col(s.LABEL).alias("y"), F.col("probability").alias("s"))
            scored = tested if scored is None else scored.unionByName(tested)
    schema = f"{s.PERIOD_COL} string, train_rows bigint, test_rows bigint, positives bigint"
    tests = gold.sparkSession.createDataFrame(out, schema)
    if scored is None:
        return tests.select("*", *[F.lit(None).cast("double").alias(c) for c in ("roc_auc", "auprc_lift", "brier")])
    ranking = m.ranking_metrics(m.threshold_table(scored, [s.PERIOD_COL]), [s.PERIOD_COL]).select(s.PERIOD_COL, "roc_auc", "auprc_lift")
    return tests.join(ranking, s.PERIOD_COL, "left").join(m.brier(scored, [s.PERIOD_COL]), s.PERIOD_COL, "left")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the propensity model would have done in each period, knowing only earlier ones."""
    return backtest(overwrite_table(build_gold_training(spark, data_dir), run_folder(spark, "backtest")))


# -- attributions --------------------------------------------------------------

def linear_attributions(rows: DataFrame, coefficients: list[float]) -> DataFrame:
    """Add ``values``: coef_j * (x_j - mean_j) for each feature; means are one aggregate."""
    means = rows.agg(*[F.avg(F.col("features")[j]) for j in range(len(coefficients))]).first()
    mean = F.array(*[F.lit(float(x)) for x in means])
    coef = F.array(*[F.lit(float(c)) for c in coefficients])
    return rows.withColumn("values", F.zip_with(F.zip_with("features", mean, lambda x, u: x - u), coef, lambda dx, c: dx * c))


def _lr_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of all train rows, also those without a 0/1 label, which the model is not fitted on."""
    matrix = training_matrix(spark, data_dir)[0]
    model = mdl.fit_classifier(mdl.logistic_regression(), fit_rows(matrix))
    return linear_attributions(matrix.where(F.col("set_type") == "train"), list(model.model.stages[-1].coefficients.toArray()))


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of the logistic model's logit for each train row."""
    return _lr_attributions(spark, data_dir).select(s.CLIENT_KEY, s.PERIOD_COL, F.posexplode("values").alias("feature_index", "value"))


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: rows whose attributions are all below the limit, their mean
    absolute value and median."""
    small = _lr_attributions(spark, data_dir).where(F.forall("values", lambda x: F.abs(x) < F.lit(SHAPLEY_LIMIT)))
    long = small.select(F.posexplode("values").alias("feature_index", "value"))
    agg = long.groupBy("feature_index").agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs("value")).alias("mean_abs"))
    medians = list(group_medians(long, "feature_index", "value").items())
    return agg.join(spark.createDataFrame(medians, "feature_index int, median double"), "feature_index", "left")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the preprocessing summaries.

_FIT_ROWS = "SELECT * FROM member_snapshots WHERE EFF_BEG_DT < DATE '2024-01-01'"

IMPUTE_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT MEDIAN({c}::DOUBLE) FROM ({_FIT_ROWS})) AS median, "
    f"CAST((SELECT COUNT(*) - COUNT({c}) FROM member_snapshots) AS BIGINT) AS filled_rows"
    for c in MEMBER_NUMERIC
)

STANDARDIZE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, m AS mean, sd AS std, (SELECT AVG((COALESCE({c}::DOUBLE, med) - m) / sd) FROM member_snapshots) AS apply_mean
FROM (SELECT med, AVG(COALESCE(f.{c}::DOUBLE, med)) AS m, CASE WHEN STDDEV_POP(COALESCE(f.{c}::DOUBLE, med)) > 0 THEN STDDEV_POP(COALESCE(f.{c}::DOUBLE, med)) ELSE 1.0 END AS sd
      FROM ({_FIT_ROWS}) f, (SELECT MEDIAN({c}::DOUBLE) AS med FROM ({_FIT_ROWS})) GROUP BY med)"""
    for c in MEMBER_NUMERIC
)

_CLEAN = "lower(regexp_replace(regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '[^A-Za-z0-9_]+', '_', 'g'))"

IMPUTE_MODE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  (SELECT v FROM (SELECT {_CLEAN.format(c=c)} AS v, COUNT(*) AS n FROM ({_FIT_ROWS}) WHERE {c} IS NOT NULL GROUP BY 1)
   WHERE v IS NOT NULL ORDER BY n DESC, v LIMIT 1) AS mode,
  CAST((SELECT COUNT(*) FROM member_snapshots WHERE {_CLEAN.format(c=c)} IS NULL) AS BIGINT) AS filled_rows"""
    for c in MEMBER_CATEGORICAL
)

ONE_HOT_ENCODE_SQL = f"""
WITH fit AS (SELECT {_CLEAN.format(c="SEGMENT")} AS v FROM ({_FIT_ROWS})),
mode AS (SELECT v FROM (SELECT v, COUNT(*) AS n FROM fit WHERE v IS NOT NULL GROUP BY v) ORDER BY n DESC, v LIMIT 1),
levels AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS level_index FROM (SELECT DISTINCT v FROM fit WHERE v IS NOT NULL)),
app AS (SELECT COALESCE({_CLEAN.format(c="SEGMENT")}, (SELECT v FROM mode)) AS segment FROM member_snapshots)
SELECT app.segment, levels.level_index, CAST(COUNT(*) AS BIGINT) AS rows
FROM app LEFT JOIN levels ON app.segment = levels.v GROUP BY 1, 2"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH g AS ({GOLD_TRAINING_TABLE_SQL}),
t AS (SELECT * FROM g WHERE set_type = 'train' AND target IN (0, 1))
SELECT target, CAST(COUNT(*) AS BIGINT) AS rows,
  (SELECT COUNT(*) FROM t) / ((SELECT COUNT(DISTINCT target) FROM t) * COUNT(*)::DOUBLE) AS weight
FROM t GROUP BY target"""

TEMPORAL_SPLIT_SQL = f"""
WITH g AS ({GOLD_TRAINING_TABLE_SQL})
SELECT set_type, target, CAST(COUNT(*) AS BIGINT) AS rows FROM g WHERE set_type IN ('train', 'test') GROUP BY 1, 2"""


def permutation_shapley_values(spark: SparkSession, data_dir: str, n_permutations: int = 4) -> DataFrame:
    """Sampled Shapley values of the boosted-trees probability for each train
    row (background: training feature means)."""
    from panelprop.functions.random import with_copy_index
    from panelprop.operators.attribution import sampled_shapley

    matrix, _ = training_matrix(spark, data_dir)
    rows = with_copy_index(fit_rows(matrix).select(s.CLIENT_KEY, s.PERIOD_COL, "features", s.LABEL), "_row_key").checkpoint(eager=True)
    model = mdl.fit_classifier(mdl.boosted_trees(), rows)
    d = rows.select(F.size("features")).first()[0]
    means = rows.agg(*[F.avg(F.col("features")[j]).alias(f"m{j}") for j in range(d)]).first()
    values = sampled_shapley(model, rows, "_row_key", [means[f"m{j}"] for j in range(d)], n_permutations, s.SEED)
    ids = rows.select("_row_key", s.CLIENT_KEY, s.PERIOD_COL)
    return values.join(ids, "_row_key").select(s.CLIENT_KEY, s.PERIOD_COL, "feature_index", "value")
