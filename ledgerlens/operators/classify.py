"""Predict the spend class of expense categories the mapping leaves unlabelled.

Category names read "accounting head - business area" or "head to area"
("Capital grant - digital", "Cash transfer to markets"), and the head carries
the class. A multinomial naive Bayes model, trained with Spark ML on the
labelled names, sees the head's words (marked as head words), the whole head
as one term, and every word of the name; a name without a separator
contributes its words and word pairs. Names are lower-cased and trimmed first,
so case and padding never change a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer,
                                StringIndexer)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_spaces

FEATURES = 1 << 12
# The accounting head of a category name: the words before " - " or " to ".
_HEAD = "regexp_extract(text, '^(.+?) (-|to) ', 1)"


def category_key(c) -> F.Column:
    """The text a category is classified by: trimmed and lower-cased."""
    return F.lower(trim_spaces(c))


def training_rows(categories: DataFrame) -> DataFrame:
    """Labelled names (trimmed), exact repeats once: columns text, spend_class."""
    return (categories.where(F.col("spend_class").isNotNull())
                      .select(trim_spaces("expense_type").alias("expense_type"), "spend_class")
                      .distinct()
                      .withColumn("text", category_key("expense_type")))


def class_pipeline(smoothing: float = 0.1) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9']+",
                            toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    merge = SQLTransformer(statement=(
        f"SELECT *, CASE WHEN {_HEAD} = '' THEN concat(words, bigrams) ELSE concat("
        f"transform(split({_HEAD}, ' '), w -> concat('h_', w)), "
        f"array(concat('head=', {_HEAD})), words) END AS terms FROM __THIS__"))
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES)
    label = StringIndexer(inputCol="spend_class", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tokens, bigrams, merge, tf, label, nb])


def fit_class_model(train: DataFrame) -> PipelineModel:
    """Fit the naive Bayes pipeline on rows with ``text`` and ``spend_class``."""
    return class_pipeline().fit(train)


def predict_classes(model: PipelineModel, names: DataFrame) -> DataFrame:
    """Add ``predicted_class`` to rows with a ``text`` column."""
    labels = model.stages[4].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels)
    return to_name.transform(model.transform(names))


def predict_unlabelled(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Predicted class of every clean expense type whose trimmed name has no label."""
    train = training_rows(categories)
    model = fit_class_model(train)
    labelled = train.select(F.col("expense_type").alias("_key")).distinct()
    names = (clean.where(F.col("expense_type").isNotNull()).select("expense_type").distinct())
    todo = (names.join(labelled, trim_spaces(names["expense_type"]) == labelled["_key"],
                       "left_anti")
                 .withColumn("text", category_key("expense_type")))
    return predict_classes(model, todo).select("expense_type", "predicted_class")
