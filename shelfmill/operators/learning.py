"""Models trained on the clean catalogue to impute values and flag anomalies in new listings.

Each model is a table with one row per term. It is trained by aggregation and applied by a join, so
it scales to any number of terms and categories and never has to fit on a single machine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    rint,
    row_number,
    size,
    struct,
    trim,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmill.functions.numbers import finite_or_null
from shelfmill.functions.text import title_words
from shelfmill.limits import votes_per_task
from shelfmill.operators.joins import Lookup, join_lookup
from shelfmill.schemas import GROUP_FIELDS
from shelfmill.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)

# Placeholder category values, treated as unlabelled.
UNKNOWN_CATEGORIES = ("", "unknown")
# A price is suspicious if it is above or below the expected price by more than this factor.
SUSPICIOUS_FACTOR = 4

# Smoothing pseudocount added to every term, distributed across categories by their priors.
_SMOOTHING = 0.3
# L2 penalty on a word's coefficient, equivalent to this many listings where it had no effect.
_WORD_PENALTY = 1.0
_GROUP_PENALTY = 0.01


def _drop_null_titles(rows: DataFrame) -> DataFrame:
    return rows.where(col("title").isNotNull())


def _price_terms() -> Column:
    """Return title word, category and source features; only the last two contain an equals sign."""
    group_terms = [
        concat_ws("", lit(f"{name}="), trim(lower(name))) for name in GROUP_FIELDS
    ]
    return concat(title_words(col("title")), array(*group_terms))


def _wording(*columns: str) -> Column:
    """Hash the lowercased columns so that rows with identical model inputs are scored once."""
    lowercased = [coalesce(lower(name), lit("")) for name in columns]
    return xxhash64(*lowercased).alias("_wording")


def _explode_distinct_terms(
    rows: DataFrame, terms: Column, *columns: str, tasks: int = 0
) -> DataFrame:
    """Return one row per ``_wording`` hash and ``term``.

    If ``tasks`` is set, repartition by ``_wording`` into that many partitions.
    """
    inputs = rows.select(
        _wording(*columns), *[lower(name).alias(name) for name in columns]
    )
    inputs = inputs.fillna("").distinct()
    if tasks:
        inputs = inputs.repartition(tasks, "_wording")
    return inputs.select("_wording", explode(terms).alias("term"))


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier over title words. ``words`` is None if there was no training data.

    A word has a weight for each category in which it is significantly frequent, and always for
    its most likely category. All other categories share one rate, which keeps the model sparse.
    """

    words: DataFrame | None
    commonest: str | None = None
    commonest_share: float = 0.0

    @classmethod
    def fit(cls, products: DataFrame) -> CategoryModel:
        """Train on all products that have a title and a known category."""
        labelled = _drop_null_titles(products).where(
            ~col("category").isin(*UNKNOWN_CATEGORIES)
        )
        category_counts, metrics = checkpoint_with_metrics(
            labelled.groupBy("category").count(),
            categories=F.count("*"),
            examples=F.sum("count"),
            largest=F.max("count"),
            commonest=F.max(struct("count", "category"))["category"],
        )
        if not metrics["categories"]:
            return cls(None)
        priors = category_counts.select(
            "category", (col("count") / metrics["examples"]).alias("prior")
        )
        occurrences = labelled.select(
            "category", explode(title_words(col("title"))).alias("term")
        )
        term_category_counts = join_lookup(
            occurrences.groupBy("term", "category").count(), priors, ["category"]
        )

        count = col("count")
        prior = col("prior")
        total = col("total")
        term_window = Window.partitionBy("term")
        significance = count * log(count / (total * prior))
        is_top_category = (
            row_number().over(term_window.orderBy(significance.desc(), "category")) == 1
        )
        threshold = when(is_top_category, 0).otherwise(
            math.log(metrics["categories"]) / 2
        )
        significant_pairs = (
            term_category_counts.withColumn("total", F.sum(count).over(term_window))
            .withColumn("is_telling", significance > threshold)
            .where("is_telling")
        )
        remaining_prior = greatest(
            1 - F.sum(prior).over(term_window), lit(1 / metrics["examples"])
        )
        background_rate = (total - F.sum(count).over(term_window)) / remaining_prior
        likelihood_ratio = (count / prior + _SMOOTHING) / (background_rate + _SMOOTHING)
        weighted = significant_pairs.withColumn("weight", log(likelihood_ratio))
        category_weights = collect_list(struct("category", "prior", "weight")).alias(
            "votes"
        )
        term_weights = checkpoint(weighted.groupBy("term").agg(category_weights))
        return cls(
            term_weights, metrics["commonest"], metrics["largest"] / metrics["examples"]
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a title, adding ``predicted_category`` and ``confidence``."""
        scored = _drop_null_titles(rows)
        category = lit(self.commonest).cast("string")
        confidence = lit(self.commonest_share)
        if self.words is not None:
            keyed = scored.select("*", _wording("title"))
            scored = join_lookup(keyed, self._verdicts(scored), ["_wording"], "left")
            category = coalesce("_category", category)
            confidence = coalesce("_confidence", confidence)
        return scored.select(
            *rows.columns,
            category.alias("predicted_category"),
            confidence.alias("confidence"),
        )

    def misfiled(self, rows: DataFrame, min_confidence: float = 0.99) -> DataFrame:
        """Return the rows whose known category differs from a high-confidence prediction."""
        actual = trim(lower("category"))
        predicted = trim(lower("predicted_category"))
        scored = self.predict(rows.where(~actual.isin(*UNKNOWN_CATEGORIES)))
        return scored.where(
            (actual != predicted) & (col("confidence") >= min_confidence)
        )

    def _verdicts(self, rows: DataFrame) -> DataFrame:
        """Return each distinct title's top category if it reaches the majority-class baseline.

        Term-category weights (``votes``) far outnumber titles, so their count sets the number of
        partitions for the join and aggregation. They are counted on the input rows, whose titles
        may be much longer than the training titles. Weights are shuffled as one array per term,
        and each title is then scored within a single partition.
        """
        spark = rows.sparkSession
        words = title_words(col("title"))
        term_counts = rows.select(explode(words).alias("term")).groupBy("term").count()
        known_terms = term_counts.join(self.words.hint("merge"), "term")
        observed_terms, get_metrics = observe_metrics(
            known_terms, votes=F.sum(col("count") * size("votes"))
        )
        weight_lookup = Lookup(observed_terms, ["term"], "count")
        required_partitions = math.ceil(
            (get_metrics()["votes"] or 0) / votes_per_task(spark)
        )
        num_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
        terms = _explode_distinct_terms(rows, words, "title", tasks=num_partitions)
        weight_arrays = (
            weight_lookup.join(terms)
            .select("_wording", "votes")
            .repartition(num_partitions, "_wording")
        )
        category_weights = weight_arrays.select("_wording", inline("votes"))
        # Round so that floating-point summation order cannot decide a tie.
        score = (rint((log("prior") + F.sum("weight")) * 1e9) / 1e9).alias("score")
        scores = category_weights.groupBy("_wording", "category", "prior").agg(score)
        best_score = col("best")
        with_best_score = scores.withColumn(
            "best", F.max("score").over(Window.partitionBy("_wording"))
        )
        unscored_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-best_score)
        return (
            with_best_score.where(best_score >= math.log(self.commonest_share) - 1e-9)
            .groupBy("_wording", best_score)
            .agg(
                F.min(when(col("score") == best_score, col("category"))).alias(
                    "_category"
                ),
                (1 / (F.sum(exp(col("score") - best_score)) + unscored_mass)).alias(
                    "_confidence"
                ),
            )
            .drop("best")
        )


@dataclass(frozen=True)
class PriceModel:
    """Regression of log price on title words, category and source; each term scales the price."""

    effects: Lookup | None
    level: float | None = None
    lowest: float | None = None
    highest: float | None = None

    @classmethod
    def fit(cls, products: DataFrame, min_gain: float = 0.03) -> PriceModel:
        """Train on all products that have a title and a finite, positive price.

        Training stops when an iteration removes less than ``min_gain`` of the remaining squared
        error.
        """
        priced = _drop_null_titles(products).where(finite_or_null(col("price")) > 0)
        examples, metrics = checkpoint_with_metrics(
            priced.select("price", _price_terms().alias("terms")),
            level=avg(log("price")),
            error=var_pop(log("price")) * F.count("*"),
            lowest=F.min("price"),
            highest=F.max("price"),
        )
        if metrics["level"] is None:
            return cls(None)
        target = (log("price") - metrics["level"]).alias("target")
        coefficients = _fit_ridge_regression(
            examples.select(target, "terms"), metrics.pop("error"), min_gain
        )
        return cls(Lookup(coefficients, ["term"]), **metrics)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a title, adding ``expected_price`` and a ``suspicious`` flag.

        The expected price is clamped to the range of the training prices.
        """
        price = col("price")
        feature_columns = ("title", *GROUP_FIELDS)
        scored = _drop_null_titles(rows).withColumn("price", finite_or_null(price))
        estimate = lit(None).cast("double")
        if self.effects is not None:
            terms = _explode_distinct_terms(scored, _price_terms(), *feature_columns)
            known_terms = self.effects.join(terms.withColumn("term", xxhash64("term")))
            effect_sums = known_terms.groupBy("_wording").agg(
                F.sum("effect").alias("_effect")
            )
            scored = join_lookup(
                scored.select("*", _wording(*feature_columns)),
                effect_sums,
                ["_wording"],
                "left",
            )
            capped = least(exp(self.level + zeroifnull("_effect")), lit(self.highest))
            estimate = greatest(capped, lit(self.lowest))
        expected = col("expected_price")
        is_outlier = (price > expected * SUSPICIOUS_FACTOR) | (
            price < expected / SUSPICIOUS_FACTOR
        )
        predictions = scored.select(*rows.columns, estimate.alias("expected_price"))
        return predictions.withColumn("suspicious", coalesce(is_outlier, lit(False)))


def _fit_ridge_regression(
    examples: DataFrame, error: float, min_gain: float
) -> DataFrame:
    """Fit an ``effect`` per hashed ``term`` so that each example's sum approximates its ``target``.

    Solves ridge regression by conjugate gradients, preconditioned by term frequency. The solver's
    vectors are columns of one table, and each iteration joins the search direction to the examples.
    """
    indexed = examples.withColumn("example", monotonically_increasing_id())
    occurrences = indexed.select("example", "target", explode("terms").alias("text"))
    occurrences = occurrences.withColumn("term", xxhash64("text"))
    penalty = F.max(
        when(col("text").contains("="), _GROUP_PENALTY).otherwise(_WORD_PENALTY)
    )
    residual, preconditioner, direction, hessian_product = map(
        col, ("slope", "curvature", "direction", "push")
    )
    state = occurrences.groupBy("term").agg(
        penalty.alias("penalty"),
        (F.count("*") + penalty).alias("curvature"),
        F.sum("target").alias("slope"),
        lit(0.0).alias("effect"),
    )
    state = checkpoint(state.withColumn("direction", residual / preconditioner))
    postings = checkpoint(occurrences.select("example", "term"))

    while True:
        direction_lookup = Lookup(
            state.select("term", "direction", "curvature"), ["term"], "curvature"
        )
        posting_directions = direction_lookup.join(postings)
        prediction_deltas = posting_directions.withColumn(
            "shift", F.sum(direction).over(Window.partitionBy("example"))
        )
        with_gram_product = state.join(
            prediction_deltas.groupBy("term").agg(F.sum("shift").alias("push")), "term"
        )
        state, dot_products = checkpoint_with_metrics(
            with_gram_product.withColumn(
                "push", hessian_product + col("penalty") * direction
            ),
            slopes=F.sum(residual * residual / preconditioner),
            mixed=F.sum(residual * hessian_product / preconditioner),
            pushes=F.sum(hessian_product * hessian_product / preconditioner),
            stiffness=F.sum(direction * hessian_product),
        )
        if not dot_products["stiffness"]:
            return state.select("term", "effect")
        step_size = dot_products["slopes"] / dot_products["stiffness"]
        beta = (
            1
            + step_size
            * (step_size * dot_products["pushes"] - 2 * dot_products["mixed"])
            / dot_products["slopes"]
        )
        updates = {
            "effect": col("effect") + step_size * direction,
            "slope": residual - step_size * hessian_product,
            "direction": (residual - step_size * hessian_product) / preconditioner
            + beta * direction,
        }
        state = state.withColumns(updates).drop("push")
        gain = step_size * dot_products["slopes"]
        if gain <= max(min_gain * error, 1e-12):
            return state.select("term", "effect")
        error -= gain
