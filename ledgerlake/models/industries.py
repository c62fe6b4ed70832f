"""Predict a company's industry from the concepts it reports, using naive Bayes.

The model is a table of counts that is joined rather than collected to the driver, so it scales to
any vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, ln, log1p, struct, try_divide

from ledgerlake.functions.columns import all_not_null
from ledgerlake.operators.joins import salted_join
from ledgerlake.runtime import materialize, checkpoint

HOLD_OUT_EVERY = 5
# Smoothing pseudo-count of companies per concept, distributed according to the industry priors.
PRIOR_COMPANIES = 3


def infer_missing_industries(fact_rows: DataFrame, industries: DataFrame) -> DataFrame:
    """Return ``predicted_sic`` and, if available, ``known_sic`` for every company with facts.

    A fifth of the labelled companies are held out of training so that accuracy can be measured
    from the result.
    """
    concept_usage = checkpoint(
        fact_rows.filter(all_not_null("cik")).select("cik", "fact_name").distinct()
    )
    companies = checkpoint(
        concept_usage.select("cik")
        .distinct()
        .join(industries.withColumnRenamed("sic", "known_sic"), "cik", "left")
        .withColumn(
            "is_held_out",
            all_not_null("known_sic") & (col("cik") % HOLD_OUT_EVERY == 0),
        )
    )
    train_df = companies.filter(all_not_null("known_sic") & ~col("is_held_out"))
    labels = train_df.select("cik", col("known_sic").alias("sic"))
    return companies.join(classify_companies(concept_usage, labels), "cik", "left")


def classify_companies(concept_usage: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(cik, predicted_sic)`` for each company in ``concept_usage(cik, fact_name)``.

    The model is trained on ``labels(cik, sic)``. An industry's score is
    ``ln(share) + sum(ln(1 + n / (PRIOR_COMPANIES * share)))`` over a company's concepts, where
    ``n`` is the number of companies in the industry that use the concept. Unseen pairs contribute
    zero and need no row. The most common industry is always a candidate, so it is the default when
    none of a company's concepts appear in the training data.
    """
    share = try_divide(count("*"), lit(labels.count()))
    class_priors = labels.groupBy("sic").agg(share.alias("share"))
    concept_weights = (
        concept_usage.join(labels, "cik")
        .groupBy("fact_name", "sic")
        .count()
        .join(class_priors, "sic")
        .withColumn("weight", log1p(col("count") / (PRIOR_COMPANIES * col("share"))))
    )
    majority_class = class_priors.orderBy(desc("share"), "sic").first() or {
        "sic": None,
        "share": 1.0,
    }
    fallback = _ranking_key(
        ln(lit(majority_class["share"])), lit(majority_class["sic"]).cast("string")
    )
    # Salt the join to handle skew: nearly every company and industry uses the common concepts.
    weighted_usage = salted_join(
        concept_usage, materialize(concept_weights), ["fact_name"]
    )
    scores = weighted_usage.groupBy("cik", "sic").agg(
        (ln(F.max("share")) + F.sum("weight")).alias("score")
    )
    return (
        scores.select("cik", _ranking_key(col("score"), col("sic")).alias("choice"))
        .union(concept_usage.select("cik", fallback))
        .groupBy("cik")
        .agg(F.min("choice")["sic"].alias("predicted_sic"))
    )


def _ranking_key(score: Column, sic: Column) -> Column:
    """Build a struct that sorts by descending score, breaking ties by ascending SIC code."""
    return struct((-score).alias("cost"), sic.alias("sic"))
