"""Encode each symbol's returns as a unit vector over the trading calendar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
)

from ledgerlake.analytics.bars import daily_returns
from ledgerlake.functions.numbers import clip

MIN_RETURNS = 60
# Clip returns so that a single stock split or crash cannot dominate a vector's direction.
RETURN_LIMIT = 0.1


def build_return_vectors(
    price_rows: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return ``(symbol, n_returns, vector)`` for symbols with enough returns and a non-zero norm.

    Vectors have one dimension per day on which any symbol has a return, with missing returns filled
    with zeros. The broadcast calendar and each symbol's collected returns are both bounded at one
    entry per day.
    """
    returns = daily_returns(price_rows)
    calendar = (
        returns.select("trade_date")
        .distinct()
        .withColumn("place", row_number().over(Window.orderBy("trade_date")))
        .withColumn("n_days", F.count("*").over(Window.partitionBy()))
    )
    sparse_vectors = (
        returns.join(broadcast(calendar), "trade_date")
        .withColumn("value", clip("daily_return", RETURN_LIMIT))
        .groupBy("symbol", "n_days")
        .agg(
            F.count("*").alias("n_returns"),
            sqrt(F.sum(col("value") * col("value"))).alias("norm"),
            sort_array(collect_list(struct("place", "value"))).alias("entries"),
        )
        .filter((col("n_returns") >= min_returns) & (col("norm") > 0))
    )

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def pad_and_normalize(entry: Column, index: Column) -> Column:
        previous_position = coalesce(get("entries", index - 1)["place"], lit(0))
        padding = zeros(entry["place"] - previous_position - 1)
        return concat(padding, array(entry["value"] / col("norm")))

    trailing_zeros = zeros(
        (col("n_days") - element_at("entries", -1)["place"]).cast("int")
    )
    vector = concat(flatten(transform("entries", pad_and_normalize)), trailing_zeros)
    return sparse_vectors.select("symbol", "n_returns", vector.alias("vector"))
