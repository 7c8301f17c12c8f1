"""Regression model for imputing missing or unparseable follower counts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofyear,
    floor,
    lit,
    log10,
    when,
    year,
    zeroifnull,
)

from postlake.functions.posts import age_group
from postlake.models.features import split_name
from postlake.sources.scratch import materialize_with_metrics

# Values outside these ranges are treated as missing so outliers cannot distort the coefficients.
PLAUSIBLE_AGES = (10, 100)
PLAUSIBLE_YEARS = (2000, 2050)

LEVEL_SLOTS = 512


def predict_log_followers(
    posts: DataFrame, users: DataFrame, reg_param: float = 0.02
) -> DataFrame:
    """Predict log10(1 + followers) for each post with a matching user.

    Both inputs must be unique on ``ind``. Fits a ridge regression on age and signup date, plus
    hashed categorical features for category, age group and signup year. The normal equation solver
    needs only one pass over the training rows.

    Returns ``ind``, ``split``, ``log_followers`` and ``predicted_log_followers``.
    """
    label = log10(col("follower_count") + 1)
    numeric, categorical = _features()
    is_train_row = (col("split") == "train") & (col("log_followers") < float("inf"))
    df, metrics = materialize_with_metrics(
        posts.join(users, "ind").select(
            "ind",
            split_name(col("ind"), label).alias("split"),
            label.alias("log_followers"),
            *(value.alias(name) for name, value in (numeric | categorical).items()),
        ),
        train_rows=count_if(is_train_row),
    )
    if metrics["train_rows"]:
        hasher = FeatureHasher(
            inputCols=list(categorical), outputCol="levels", numFeatures=LEVEL_SLOTS
        )
        assembler = VectorAssembler(
            inputCols=[*numeric, "levels"], outputCol="features"
        )
        ridge = LinearRegression(
            labelCol="log_followers", regParam=reg_param, solver="normal"
        )
        model = Pipeline(stages=[hasher, assembler, ridge]).fit(df.filter(is_train_row))
        df = model.transform(df)
    else:
        df = df.withColumn("prediction", lit(None).cast("double"))
    return df.selectExpr(
        "ind", "split", "log_followers", "prediction AS predicted_log_followers"
    )


def _features() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return numeric features (nulls become 0) and categorical ones (nulls become a category)."""
    age = _null_if_out_of_range(col("age"), PLAUSIBLE_AGES)
    signup_year = _null_if_out_of_range(
        year("date_joined") + dayofyear("date_joined") / 367, PLAUSIBLE_YEARS
    )
    numeric = {
        "age": age - PLAUSIBLE_AGES[0],
        "joined": signup_year - PLAUSIBLE_YEARS[0],
    }
    categorical = {
        "category": col("category"),
        "age_group": age_group(age),
        "year": floor(signup_year),
    }
    return (
        {name: zeroifnull(value) for name, value in numeric.items()},
        {
            name: coalesce(value.cast("string"), lit(""))
            for name, value in categorical.items()
        },
    )


def _null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    return when(value.between(*bounds), value)
