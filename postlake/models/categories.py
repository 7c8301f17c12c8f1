"""Impute missing categories from post text."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit

from postlake.models.features import split_name, words

# The model is collected on the driver and sent to every executor; this many weights take 256 MB.
MAX_WEIGHTS = 1 << 25


def predict_categories(
    posts: DataFrame, num_features: int = 1 << 15, smoothing: float = 0.05
) -> DataFrame:
    """Return the ``split``, original category and ``predicted_category`` of each cleaned post.

    Fits multinomial naive Bayes on hashed title, description and tag words in one pass over the
    training split. The model has categories x features weights regardless of the number of posts.
    Raises ``ValueError`` if that would exceed ``MAX_WEIGHTS``.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    df = hashing_tf.transform(
        posts.select(
            "ind",
            split_name(col("ind"), col("category")).alias("split"),
            "category",
            words("title", "description", "tag_list").alias("words"),
        )
    )
    train_df = df.filter(col("split") == "train")
    num_categories = train_df.agg(approx_count_distinct("category")).first()[0]
    if num_categories * num_features > MAX_WEIGHTS:
        raise ValueError(
            f"about {num_categories} categories are too many for {num_features} features"
        )
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    if indexer.labels:
        classifier = NaiveBayes(
            smoothing=smoothing, probabilityCol="", rawPredictionCol=""
        )
        model = classifier.fit(indexer.transform(train_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        df = label_decoder.transform(model.transform(df))
    else:
        df = df.withColumn("predicted_category", lit(None).cast("string"))
    return df.select("ind", "split", "category", "predicted_category")
