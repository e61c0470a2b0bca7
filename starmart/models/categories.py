"""Category suggestions for spellings that match no token rule or occur only once."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import is_blank
from starmart.rules import UNKNOWN_LABEL
from starmart.session import materialize
from starmart.warehouse.star import Star

NGRAM_SIZES = (2, 3, 4)
# Feature hashing keeps the model size fixed, regardless of the number of spellings.
NUM_FEATURES = 2**15
SMOOTHING = 0.05


def predict_categories(star: Star) -> DataFrame:
    """Predict a category and confidence for each spelling that is unclassified or occurs once.

    Trains a naive Bayes classifier on character n-grams of the recurring spellings that the rules
    classify. A typo leaves most of a word's n-grams intact even when it breaks the token match.
    """
    spellings = materialize(star.totals(["spelling_key", "category"]))
    is_training_row = (F.col("order_count") > 1) & (F.col("category") != UNKNOWN_LABEL)
    # Safe to collect: there is at most one label per rule.
    labels = sorted(
        spellings.filter(is_training_row).agg(F.collect_set("category")).first()[0]
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES
    )
    features_df = hashing_tf.transform(
        spellings.withColumn("grams", _char_ngrams("spelling_key"))
    )
    inference_df = features_df.filter(~is_training_row & ~is_blank("spelling_key"))

    suggestion = confidence = F.lit(None)
    if labels:
        label_index = F.array_position(F.lit(labels), F.col("category")) - 1
        training_df = features_df.filter(is_training_row).withColumn(
            "label", label_index
        )
        inference_df = (
            NaiveBayes(smoothing=SMOOTHING).fit(training_df).transform(inference_df)
        )
        suggestion = F.get(F.lit(labels), F.col("prediction").cast("int"))
        confidence = _confidence(
            vector_to_array(F.col("rawPrediction")), F.size("grams")
        )
    return inference_df.select(
        "spelling_key",
        "order_count",
        F.col("category").alias("rule_category"),
        suggestion.cast("string").alias("suggested_category"),
        confidence.cast("double").alias("confidence"),
    )


def _confidence(log_scores: Column, ngram_count: Column) -> Column:
    """Return the top label's softmax probability, with log scores divided by the n-gram count.

    Naive Bayes treats overlapping n-grams as independent, so its raw probabilities are
    overconfident, even for text unlike anything in the training data.
    """
    max_score = F.array_max(log_scores)
    odds = F.transform(
        log_scores, lambda score: F.exp((score - max_score) / ngram_count)
    )
    return 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)


def _char_ngrams(column: str) -> Column:
    """Extract all overlapping character n-grams from the text, padded with a space at each end."""
    padded = F.concat(F.lit(" "), F.trim(column), F.lit(" "))
    patterns = (F.lit(f"(?s)(?=(.{{{size}}}))") for size in NGRAM_SIZES)
    return F.concat(*(F.regexp_extract_all(padded, pattern) for pattern in patterns))
