"""Predict a product's chapter from its description tokens using naive Bayes.

The model is a table of counts, so subtracting a product's own contribution gives a leave-one-out
prediction. Predictions that differ from the listed chapter are candidates for review.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.money import zero_if_null
from tradewind.operators.joins import LookupTable
from tradewind.operators.lookups import join_dimension
from tradewind.operators.ranking import top_code_by
from tradewind.operators.totals import group_total, sum_trade_by
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize

# Added to every product with a description, so its counts give the chapter sizes.
_WILDCARD_TOKEN = ""
# The odds that a token is drawn from its chapter's vocabulary rather than the global one.
_OWN_VOCABULARY_ODDS = 9.0


def suggest_product_chapters(products: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return each product's `listed_sh2`, `suggested_sh2` and the suggestion's `confidence`.

    The suggestion is null if the product has no description or there are no others to train on.
    """
    labeled = join_dimension(
        products, "co_sh6", hierarchy, "co_sh6", F.col("co_sh2").alias("listed_sh2")
    )
    tokens = materialize(_tokenize_descriptions(labeled).repartition("co_ncm"))
    counts = (
        tokens.dropna().groupBy("word", F.col("listed_sh2").alias("chapter")).count()
    )
    counts = LookupTable(counts.withColumn("anywhere", group_total("count", "word")))
    chapter_sizes = (
        counts.rows.filter(F.col("word") == _WILDCARD_TOKEN)
        .drop("word")
        .toDF("chapter", "size", "placed")
    )

    self_count = F.col("listed_sh2").eqNullSafe(F.col("chapter")).cast("int")
    is_labeled = F.isnotnull("listed_sh2").cast("int")
    chapter_frequency = (F.col("count") - self_count) / (F.col("size") - self_count)
    global_frequency = (F.col("anywhere") - is_labeled) / (F.col("placed") - is_labeled)
    token_score = F.when(
        F.col("word") == _WILDCARD_TOKEN, F.log(F.col("size") - self_count)
    ).otherwise(F.log1p(_OWN_VOCABULARY_ODDS * chapter_frequency / global_frequency))
    scores = (
        counts.join_to(tokens, "word", spread_by="co_ncm")
        .filter(F.col("count") > self_count)
        .join(chapter_sizes, "chapter")
        .groupBy("co_ncm", "chapter")
        .agg(F.round(F.sum(token_score), 6).alias("score"))
    )
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("co_ncm")))
    candidates = scores.withColumn("odds", odds).groupBy("co_ncm")
    predictions = candidates.agg(
        top_code_by("chapter", "score").alias("suggested_sh2"),
        (1 / F.sum("odds")).alias("confidence"),
    )
    return labeled.select("co_ncm", "listed_sh2").join(predictions, "co_ncm", "left")


def _tokenize_descriptions(products: DataFrame) -> DataFrame:
    with_description = products.filter(
        F.isnotnull("no_ncm_por") | F.isnotnull("no_ncm_ing")
    )
    text = F.lower(F.upper(F.concat_ws(" ", "no_ncm_por", "no_ncm_ing")))
    tokens = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return with_description.select(
        "co_ncm",
        "listed_sh2",
        F.explode(F.array_append(tokens, _WILDCARD_TOKEN)).alias("word"),
    )


def suggest_product_chapters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's suggested chapter along with its export and import totals."""
    tables = Tables(spark, data_dir)
    suggestions = suggest_product_chapters(tables.products, tables.hierarchy)
    with_totals = suggestions.join(
        sum_trade_by(tables.fact, "co_ncm"), "co_ncm", "left"
    )
    return with_totals.withColumns(
        {name: zero_if_null(name) for name in ("exports", "imports")}
    )
