"""Predict product categories from title and description words using naive Bayes.

The model is a word count table applied with a join, so the vocabulary does not need to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layers.current import CurrentView
from strata.operators.joins import lookup_join
from strata.sources.scratch import materialize

SMOOTHING = 0.5
TEST_SPLIT_MODULUS = 5


def predict_categories(training_data: DataFrame, products: DataFrame) -> DataFrame:
    """Train on the ``known_category`` labels in ``training_data`` and add ``predicted_category`` to ``products``.

    Only categories that share a word with the product are candidates. If there are none, the prediction falls
    back to the most frequent category, or null if the training data is empty.
    """
    word_counts = materialize(
        _words(training_data, "known_category")
        .groupBy("word", "known_category")
        .count()
    )
    vocab_size = word_counts.select("word").distinct().count()
    class_counts = training_data.groupBy("known_category").agg(
        F.count("*").alias("examples")
    )
    class_stats = (
        word_counts.groupBy("known_category")
        .agg(F.sum("count").alias("all_words"))
        .join(class_counts, "known_category")
    )

    # Penalize every in-vocabulary word as if the category had never seen it, then correct for the words it has seen.
    # This keeps the join sparse: each word joins only to the categories that contain it.
    in_vocab_words = lookup_join(
        _words(products, "product_id"),
        word_counts.select("word").distinct(),
        "word",
        "left_semi",
    )
    doc_lengths = in_vocab_words.groupBy("product_id").agg(F.count("*").alias("length"))
    match_scores = (
        lookup_join(_words(products, "product_id"), word_counts, "word", "inner")
        .groupBy("product_id", "known_category")
        .agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("earned"))
    )
    base_penalty = F.col("length") * F.log(F.col("all_words") / SMOOTHING + vocab_size)
    # Round so that Spark's floating-point summation order does not affect tie-breaking.
    neg_log_posterior = F.round(base_penalty - F.col("earned") - F.log("examples"), 9)
    predictions = (
        lookup_join(
            match_scores.join(doc_lengths, "product_id"), class_stats, "known_category"
        )
        .groupBy("product_id")
        .agg(
            F.min_by(
                "known_category", F.struct(neg_log_posterior, "known_category")
            ).alias("choice")
        )
    )
    majority_class = class_counts.agg(
        F.min_by("known_category", F.struct(-F.col("examples"), "known_category"))
    ).scalar()
    predicted_category = F.coalesce("choice", majority_class).alias(
        "predicted_category"
    )
    return products.join(predictions, "product_id", "left").select(
        *products.columns, predicted_category
    )


def _words(products: DataFrame, keep: str) -> DataFrame:
    """Explode each product into distinct words, so repetition in a long description cannot outweigh the title."""
    text = F.lower(F.concat_ws(" ", "title", "description"))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), 0)
    return products.select(keep, F.explode(F.array_distinct(words)).alias("word"))


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product. Labelled products with an ID divisible by five form the test set."""
    data_split = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.col("product_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    products = materialize(
        CurrentView(spark, data_dir)
        .products.withColumn("known_category", F.nullif(F.trim("category"), F.lit("")))
        .select(
            "product_id",
            data_split.alias("data_split"),
            "known_category",
            "title",
            "description",
        )
    )
    return predict_categories(
        products.filter(F.col("data_split") == "train"), products
    ).drop("title", "description")
