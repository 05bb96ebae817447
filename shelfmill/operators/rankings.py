"""Product rankings by customer rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, row_number

from shelfmill.operators.grouping import top_n_per_group
from shelfmill.operators.joins import join_lookup

BEST_RATING = 5


def top_rated(products: DataFrame, n: int = 10, prior_reviews: int = 25) -> DataFrame:
    """Return the ``n`` top-rated products per category, with their ``score`` and ``rank``.

    The score is a Bayesian average that adds ``prior_reviews`` reviews at the category's mean
    rating, so a single five-star review doesn't outrank a 4.8 from a thousand reviews.
    """
    rating = col("rating")
    review_count = col("review_count").cast("double")
    is_rated = (rating > 0) & (rating <= BEST_RATING) & (review_count > 0)
    rated = products.where(col("category").isNotNull() & is_rated)
    category_means = rated.groupBy("category").agg(avg(rating).alias("_mean"))
    score = (review_count * rating + prior_reviews * col("_mean")) / (
        review_count + prior_reviews
    )
    scored = (
        join_lookup(rated, category_means, ["category"])
        .withColumn("score", score)
        .drop("_mean")
    )

    sort_keys = [-col("score"), col("id")]
    rank = row_number().over(Window.partitionBy("category").orderBy(*sort_keys))
    return top_n_per_group(scored, ["category"], sort_keys, n).withColumn("rank", rank)
