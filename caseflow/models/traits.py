"""Linear models over categorical features, given as an array of tokens such as ``court=TJSP``.

Input DataFrames need the columns ``traits`` (the feature tokens) and ``held_out``. Held-out rows
are scored but never used to fit the model or its vocabulary.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.histograms import mann_whitney
from caseflow.storage.files import temporary_folder
from caseflow.storage.workspace import get_shared_dir

# Hold out about a fifth of the cases, using a criterion that is independent of the outcome.
HOLDOUT_CONDITION = "day(data_ajuizamento) % 5 = 0"

# Round predictions so that they don't depend on the floating-point summation order across tasks.
_DECIMAL_PLACES = 6


def categorical_feature(name: str, value: Column | str) -> Column:
    """Build the feature token ``name=value``. Null is treated as its own category."""
    return F.concat_ws("=", F.lit(name), value)


def with_probability(
    df: DataFrame, label_col: str, output_col: str, l2_penalty: float = 20.0
) -> DataFrame:
    """Fit a logistic regression and add the predicted probability that ``label_col`` is true.

    ``l2_penalty`` is the precision of a prior that shrinks the coefficients of rare features toward
    zero. It doesn't scale with the row count, so its effect decreases as the training set grows.
    """
    train_df = _training_rows(df, F.col(label_col).cast("double"))
    count, positives = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, count):
        return df.withColumn(output_col, F.lit((positives + 1) / (count + 2)))
    estimator = LogisticRegression(
        regParam=l2_penalty / count, standardization=False, maxIter=50, tol=1e-4
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], _DECIMAL_PLACES)
    return _fit_and_score(df, train_df, estimator).select(
        *df.columns, probability.alias(output_col)
    )


def with_predicted_days(
    df: DataFrame, days_col: str, output_col: str, l2_penalty: float = 3.0
) -> DataFrame:
    """Fit a linear regression on the rows where ``days_col`` isn't null and add the predicted duration.

    The target is log-transformed, so features have multiplicative effects and predictions stay
    near the median instead of being inflated by a few very long cases.
    """
    train_df = _training_rows(df, F.log1p(days_col))
    count = train_df.count()
    if count == 0:
        return df.withColumn(output_col, F.lit(0.0))
    estimator = LinearRegression(regParam=l2_penalty / count, standardization=False)
    predicted_days = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 1)
    return _fit_and_score(df, train_df, estimator).select(
        *df.columns, predicted_days.alias(output_col)
    )


def held_out_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Return the ROC AUC on the held-out rows, or None unless both classes are present."""
    held_out = df.filter("held_out").selectExpr(
        "held_out", f"round({score}, 4) AS score", f"NOT {label} AS other"
    )
    stats = (
        mann_whitney(held_out, ["held_out"], "score", "other")
        .filter("pairs > 0")
        .first()
    )
    return None if stats is None else float(stats.half_wins / (2 * stats.pairs))


def held_out_mae(df: DataFrame, actual: str, predicted: str) -> float | None:
    """Return the mean absolute error on held-out rows with a known actual value, or None if there are none."""
    return (
        df.filter("held_out")
        .agg(F.avg(F.abs(F.col(actual) - F.col(predicted))))
        .first()[0]
    )


def _training_rows(df: DataFrame, label: Column) -> DataFrame:
    return df.filter("NOT held_out").select("traits", label.alias("label")).dropna()


def _fit_and_score(
    df: DataFrame, train_df: DataFrame, estimator: LinearRegression | LogisticRegression
) -> DataFrame:
    """Fit on every feature in ``train_df``, however rare, and add the model's output columns to ``df``."""
    vocab_size = train_df.select(F.explode("traits")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=vocab_size
    ).fit(train_df)
    model = estimator.fit(vectorizer.transform(train_df))
    spark = train_df.sparkSession
    # Save and reload the model to drop its reference to the session, which can't always be serialized to executors.
    with temporary_folder(spark, get_shared_dir(spark)) as model_dir:
        model.save(model_dir)
        return model.load(model_dir).transform(vectorizer.transform(df))
