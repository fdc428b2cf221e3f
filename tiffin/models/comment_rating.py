"""Prediction of a review's overall rating from its comment text."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

from tiffin.functions.measures import clamp
from tiffin.models.fitting import fit_until_converged
from tiffin.storage import materialize

_LOWEST, _HIGHEST = 1.0, 5.0
# Matches a word in any script, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
# Ridge penalty: the strength of the zero-effect prior, as an equivalent number of reviews.
_PRIOR_REVIEWS = 10


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add a ``terms`` column with the distinct unigrams and bigrams of the full comment."""
    words = regexp_extract_all(
        lower(coalesce("comment", lit(""))), lit(_WORD_PATTERN), 0
    )
    bigrams = zip_with(
        "terms",
        F.slice("terms", 2, size("terms")),
        lambda word, next_word: concat(word, lit(" "), next_word),
    )
    terms = array_union("terms", array_compact(bigrams))
    return reviews.withColumn("terms", words).withColumn("terms", terms)


@dataclass(frozen=True)
class CommentRatingModel:
    """Ridge regression on all comment terms, using feature hashing so no vocabulary is needed."""

    stages: PipelineModel | None
    mean_rating: float

    @classmethod
    def fit(cls, reviews: DataFrame, hash_bits: int = 18) -> "CommentRatingModel":
        """Fit on reviews that have a ``comment`` and a finite ``overallRating``."""
        label = col("overallRating").cast("double").alias("label")
        train_df = materialize(with_terms(reviews).select("terms", label))
        count, mean = train_df.agg(F.count("*"), avg("label")).first()
        if count < 2:
            return cls(None, mean if count else (_LOWEST + _HIGHEST) / 2)
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**hash_bits
        )
        estimator = LinearRegression(
            regParam=_PRIOR_REVIEWS / count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        regression = fit_until_converged(estimator, hashing_tf.transform(train_df))
        return cls(PipelineModel([hashing_tf, regression]), mean)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating from 1 to 5, based only on the comment."""
        if self.stages is None:
            scored = reviews.withColumn("prediction", lit(self.mean_rating))
        else:
            scored = self.stages.transform(with_terms(reviews))
        rating = clamp("prediction", _LOWEST, _HIGHEST)
        return scored.select(*reviews.columns, rating.alias("predicted"))
