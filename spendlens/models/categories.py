"""Predict a category for order lines that have a description but no category."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.functions.sheets import extract_product_kind
from spendlens.functions.text import is_blank, letters_and_digits, remove_accents
from spendlens.operators.cleaning import clean
from spendlens.operators.filters import having
from spendlens.operators.joins import join_lookup
from spendlens.storage import checkpoint

OTHER = "OTHER"
HASHED_TERMS = 2**15

# The product kind at the start of a description is more informative than any later word, so its term is repeated.
KIND_WEIGHT = 10

_DESCRIPTION_COLUMN = "product_description"


def _with_terms(descriptions: DataFrame) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(
            remove_accents(F.col(_DESCRIPTION_COLUMN)), F.lit("[A-Z0-9]+"), 0
        )
    )
    kind_term = F.concat(
        F.lit("kind="),
        letters_and_digits(extract_product_kind(F.col(_DESCRIPTION_COLUMN))),
    )
    terms = F.concat(words, F.array_compact(F.array_repeat(kind_term, KIND_WEIGHT)))
    hashing_tf = HashingTF(
        numFeatures=HASHED_TERMS, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(descriptions.withColumn("terms", terms))


def predict_categories(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return uncategorised lines that have a description, with ``predicted_category`` and ``confidence``.

    The labels are the computer categories and ``OTHER``. A description that also appears on categorised
    lines gets their most frequent label. The rest are classified by naive Bayes over all their words.
    Both methods run on distinct descriptions, so one repeated on millions of lines is processed once.
    """
    unlabelled = clean(lines.filter(is_blank(F.col("category"))))
    category = remove_accents(F.col("category"))
    label = F.when(category.isin(*rules.categories), category).when(
        category.isNotNull(), OTHER
    )
    line_counts = clean(lines.groupBy(_DESCRIPTION_COLUMN, "category").count())
    label_counts = checkpoint(
        line_counts.groupBy(_DESCRIPTION_COLUMN, label.alias("name")).agg(
            F.sum("count").alias("lines")
        )
    )
    label_counts = having(label_counts, _DESCRIPTION_COLUMN)
    training = having(label_counts, "name")
    # Safe to collect: at most one row per configured category, plus OTHER.
    label_names = sorted(
        name for (name,) in training.select("name").distinct().collect()
    )
    if not label_names:
        return having(unlabelled, _DESCRIPTION_COLUMN).selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )

    examples = _with_terms(training).withColumn(
        "label", F.array_position(F.lit(label_names), F.col("name")) - 1
    )
    model = NaiveBayes(weightCol="lines", smoothing=0.1).fit(examples)

    is_labelled = F.col("name").isNotNull()
    to_predict = (
        label_counts.groupBy(_DESCRIPTION_COLUMN)
        .agg(
            F.min(F.when(is_labelled, F.struct(-F.col("lines"), "name")))["name"].alias(
                "commonest"
            ),
            (
                F.max(F.when(is_labelled, F.col("lines")))
                / F.sum(F.when(is_labelled, F.col("lines")))
            ).alias("share"),
            F.bool_or(~is_labelled).alias("is_wanted"),
        )
        .filter("is_wanted")
    )
    predictions = model.transform(_with_terms(to_predict)).select(
        _DESCRIPTION_COLUMN,
        F.coalesce(
            "commonest", F.lit(label_names)[F.col("prediction").cast("int")]
        ).alias("predicted_category"),
        F.coalesce("share", F.array_max(vector_to_array(F.col("probability")))).alias(
            "confidence"
        ),
    )
    return join_lookup(unlabelled, predictions, [_DESCRIPTION_COLUMN])
