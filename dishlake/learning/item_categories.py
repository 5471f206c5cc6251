"""Predict a category for every item with a naive Bayes classifier over its text tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    split,
    struct,
    upper,
    when,
)

from dishlake.operators.joins import skew_join
from dishlake.plans.items import ITEM_KEY, union_items, item_type_column, get_item_links
from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Source, open_tables

SMOOTHING = 0.5
HOLDOUT_MODULUS = 5

# Sentinel token added to every item and never produced by text. Its counts give the class priors.
_ANY = "ANY"


def item_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Return every item with its predicted ``category_id`` and its ``split``.

    Items without a category are ``unlabelled``. Labelled items whose id is divisible by five are
    ``held_out`` to measure accuracy, and the rest form the ``train`` split.
    """
    tables = open_tables(spark, source)
    key_cols = list(ITEM_KEY)
    labels = get_item_links(tables["categories_to_targets"], "category_id")
    is_held_out = col("item_id") % HOLDOUT_MODULUS == 0
    splits = labels.select(
        *key_cols, when(is_held_out, "held_out").otherwise("train").alias("split")
    )
    item_texts = union_items(tables, "name", "ingredients").join(
        splits.distinct(), key_cols, "left"
    )
    # Tokenization is the most expensive step, so materialize it once for training and prediction.
    tokenized = item_texts.hint("rebalance").select(
        *key_cols, "split", _extract_item_tokens().alias("words")
    )
    items = materialize(tokenized.fillna("unlabelled", "split"), "words")

    train_df = items.join(labels.where(~is_held_out), key_cols)
    counts = train_df.select(explode("words").alias("word"), "category_id")
    counts = materialize(counts.groupBy("word", "category_id").count(), "counts")
    predictions = items.join(_predict_categories(items, counts), key_cols, "left")
    return predictions.select(
        item_type_column().alias("kind"), "item_id", "split", "category_id"
    )


def _predict_categories(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the highest-scoring category per item, given a ``count`` per word and category.

    Every in-vocabulary word of an item adds the category's log-probability for an unseen word
    (``cost``), and words observed in that category add a correction (``gain``). The model is
    therefore a sparse table of any size, and scoring is a join followed by a sum.
    """
    key_cols = list(ITEM_KEY)
    is_word = col("word") != _ANY
    vocab_size = counts.where(is_word).select("word").distinct().count()
    unseen_log_prob = log(SMOOTHING / (F.sum("count") + SMOOTHING * vocab_size))
    costs = (
        counts.where(is_word).groupBy("category_id").agg(unseen_log_prob.alias("cost"))
    )
    gain = when(is_word, log1p(col("count") / SMOOTHING)).otherwise(log("count"))
    # Decimal sums are order-independent. Flag one row per word as known so it is counted once.
    is_first_row = (
        row_number().over(Window.partitionBy("word").orderBy("category_id")) == 1
    )
    model = counts.select(
        "word",
        "category_id",
        gain.cast("decimal(8,5)").alias("gain"),
        (is_word & is_first_row).alias("known"),
    )

    item_words = items.select(*key_cols, explode("words").alias("word"))
    totals = (
        skew_join(item_words, materialize(model, "model"), "word", spread_by=key_cols)
        .groupBy(*key_cols, "category_id")
        .agg(F.sum("gain").alias("gain"), count_if("known").alias("known"))
    )
    scored = skew_join(
        totals, materialize(costs, "costs"), "category_id", spread_by=key_cols
    ).withColumn(
        "score",
        col("gain") + col("cost") * F.sum("known").over(Window.partitionBy(*key_cols)),
    )
    best_category = max_by("category_id", struct("score", "category_id"))
    return scored.groupBy(*key_cols).agg(best_category.alias("category_id"))


def _extract_item_tokens() -> Column:
    """Return the distinct tokens: sentinel, item type, lowercased name words and ingredients."""
    name_tokens = regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    # Each ingredient is one token with a leading space, so it cannot collide with a name token.
    ingredients = split(concat_ws("", lit(" "), lower("ingredients")), ",")
    return array_distinct(
        concat(array(lit(_ANY), upper(item_type_column())), name_tokens, ingredients)
    )
