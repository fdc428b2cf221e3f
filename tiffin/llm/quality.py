"""Score document quality from text features and a site-level prior.

A logistic regression on text features gives each document's likelihood ratio. Its prior comes from
a hierarchical model with corpus, host and path levels. The between-host and between-path variances
are estimated from all documents (empirical Bayes) and set the amount of shrinkage: sparse paths
shrink towards their host, and sparse hosts towards the corpus. Each level is a single group-by with
partial aggregation, so hosts can be arbitrarily large.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from tiffin.llm.recurrent import sigmoid
from tiffin.llm.stop_words import STOP_WORDS
from tiffin.llm.words import (
    LOWER_CASE_TABLE,
    Words,
    iter_text_chunks,
    matrix_to_list_array,
)
from tiffin.operators.joins import lookup_join
from tiffin.storage import materialize_as_table

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@\\^_|~{}[]",
    "\n",
)
_RIDGE_PENALTY = 0.5
_MAX_PRIOR = 0.999


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercased host, without ``www.`` or ``m.``, and its top-level directory."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``site_prior`` and the combined ``score`` for every row.

    All three scores are probabilities of high quality. ``labels`` has ``doc_id`` and ``quality``
    (0 or 1). The classifier is trained on at most ``max_examples`` labelled rows. Site statistics
    use every document: its label if available, otherwise its ``text_score``. Each document is
    excluded from its own prior (leave-one-out).

    Null text is treated as empty, and text with no words scores 0. Null labels and ids are excluded
    from training, and conflicting labels resolve to the minimum. With no labels, texts score 0.5. A
    null host gets the corpus prior; a null path is treated as its own path. Duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    site_cols = [host.cast("string").alias("host"), path.cast("string").alias("path")]
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).groupBy("doc_id").min("quality")
    )
    features = docs.select("doc_id", *site_cols, _text_features("text").alias("shape"))
    df = materialize_as_table(
        lookup_join(features, valid_labels.toDF("doc_id", "label").dropna(), "doc_id"),
        "shapes",
    )

    classifier = _Classifier.fit(df, max_examples)
    has_words = col("shape")[0] > 0
    df = df.withColumn("logit", when(has_words, classifier.logit()).otherwise(-np.inf))
    df = df.withColumn("vote", coalesce("label", _sigmoid(col("logit"))))
    df = with_site_priors(materialize_as_table(df.drop("shape"), "votes"))

    prior = least(greatest("site_prior", lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
    log_likelihood_ratio = col("logit") - classifier.base_logit
    return df.select(
        "doc_id",
        _sigmoid(col("logit")).alias("text_score"),
        prior.alias("site_prior"),
        _sigmoid(log_likelihood_ratio + log(prior / (1 - prior))).alias("score"),
    )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``site_prior``: the posterior mean ``vote`` of a row's path, given all other rows.

    This is the linear Bayes estimate of hierarchical credibility theory (Jewell, 1975).
    """
    n, mean = col("n"), col("mean")
    aggregates = [count("*").cast("double").alias("n"), avg("vote").alias("mean")]
    sum_of_squares = (var_pop("vote") * count("*")).alias("scatter")
    all_path_stats = materialize_as_table(
        df.groupBy("host", "path").agg(*aggregates, sum_of_squares), "paths"
    )
    global_mean = all_path_stats.agg(F.sum(n * mean) / F.sum(n)).first()[0] or 0.0
    path_stats = all_path_stats.where(col("host").isNotNull())
    variances = _Variances.of(path_stats)

    precision = n / (variances.documents + n * variances.paths)
    weighted_deviation = precision * (mean - global_mean)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision).alias("weight"), F.sum(weighted_deviation).alias("pull")
    )
    # Posterior variance and mean of the host, given only its other paths.
    host_variance = variances.hosts / (
        1 + variances.hosts * (col("weight") - precision)
    )
    host_mean = global_mean + host_variance * (col("pull") - weighted_deviation)
    site_stats = lookup_join(path_stats, host_stats, "host").select(
        "host",
        "path",
        n,
        mean,
        host_mean.alias("host_mean"),
        (host_variance + variances.paths).alias("variance"),
    )
    residual_sum = n * mean - col("vote") - (n - 1) * col("host_mean")
    credibility_weight = col("variance") / (
        variances.documents + (n - 1) * col("variance")
    )
    prior = coalesce(
        col("host_mean") + credibility_weight * residual_sum, lit(global_mean)
    )
    return lookup_join(df, site_stats, ["host", "path"]).select(
        *df.columns, prior.alias("site_prior")
    )


@dataclass(frozen=True)
class _Variances:
    """Variance components: documents within a path, paths within a host, and between hosts."""

    documents: float
    paths: float
    hosts: float

    @classmethod
    def of(cls, path_stats: DataFrame) -> "_Variances":
        """Compute method-of-moments estimates from a nested ANOVA, clipped at zero."""
        n, mean = col("n"), col("mean")
        host_stats = path_stats.groupBy("host").agg(
            count("*").alias("paths"),
            F.sum(n).alias("n"),
            F.sum(n * n).alias("n_squares"),
            (F.sum(n * mean) / F.sum(n)).alias("mean"),
            F.sum(n * mean * mean).alias("path_squares"),
            F.sum("scatter").alias("scatter"),
        )
        sum_cols = ("paths", "n", "n_squares", "path_squares", "scatter")
        totals = host_stats.agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            count("*").alias("hosts"),
            F.sum(n * mean).alias("votes"),
            F.sum(n * mean * mean).alias("host_squares"),
            F.sum(col("n_squares") / n).alias("path_sizes"),
            F.sum(n * n).alias("host_sizes"),
        ).first()
        if not totals.hosts or totals.n == totals.paths:
            return cls(1.0, 0.0, 0.0)

        def nonnegative_ratio(numerator: float, denominator: float) -> float:
            return max(numerator, 0.0) / denominator if denominator > 1e-6 else 0.0

        doc_variance = max(totals.scatter / (totals.n - totals.paths), 1e-6)
        path_variance = nonnegative_ratio(
            totals.path_squares
            - totals.host_squares
            - (totals.paths - totals.hosts) * doc_variance,
            totals.n - totals.path_sizes,
        )
        explained = (totals.hosts - 1) * doc_variance
        explained += path_variance * (totals.path_sizes - totals.n_squares / totals.n)
        host_variance = nonnegative_ratio(
            totals.host_squares - totals.votes**2 / totals.n - explained,
            totals.n - totals.host_sizes / totals.n,
        )
        return cls(doc_variance, path_variance, host_variance)


@dataclass(frozen=True)
class _Classifier:
    """A logistic regression on the ``shape`` features, with the log-odds of its training labels."""

    slopes: np.ndarray
    intercept: float
    base_logit: float

    @classmethod
    def fit(cls, df: DataFrame, max_examples: int) -> "_Classifier":
        labelled = df.dropna(subset="label").orderBy(xxhash64("doc_id"), "shape")
        sample = labelled.limit(max_examples).select("shape", "label").toArrow()
        if not len(sample):
            return cls(np.empty(0), 0.0, 0.0)
        features = np.stack(sample["shape"].to_numpy()).astype(float)
        labels = sample["label"].to_numpy()
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-3
        inputs = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        weights = _fit_logistic_regression(inputs, labels)
        slopes = weights[:-1] / scale
        positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
        return cls(
            slopes,
            float(weights[-1] - slopes @ mean),
            float(np.log(positive_rate / (1 - positive_rate))),
        )

    def logit(self) -> Column:
        terms = (
            col("shape")[index] * float(slope)
            for index, slope in enumerate(self.slopes)
        )
        return sum(terms, lit(self.intercept))


def _fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = sigmoid(inputs @ weights)
        current_loss = loss(weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
        if current_loss - loss(weights) < 1e-6:
            return weights


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _text_features(text_col: str) -> Column:
    def extract_features(column: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.vstack(
                [_compute_text_features(texts) for _, texts in iter_text_chunks(column)]
            )
        )

    return arrow_udf(extract_features, "array<float>")(text_col)


def _compute_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Compute word count, word length, stop word, repetition and character class features."""
    words = Words.of(texts, LOWER_CASE_TABLE)
    hashes = words.hashes()
    doc_indices = words.owners()
    word_counts = words.counts()

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)) / np.maximum(word_counts, 1)

    def equals_previous(values: np.ndarray) -> np.ndarray:
        return (values == np.roll(values, 1)) & (
            np.arange(len(values)) != words.bounds[doc_indices]
        )

    stop_words = pd.Index(Words.of([" ".join(STOP_WORDS).encode()]).hashes())
    ratios = [
        mean_per_doc(stop_words.get_indexer(hashes) >= 0),
        mean_per_doc(equals_previous(hashes)),
    ]
    for start, end in zip(words.bounds, words.bounds[1:]):
        hashes[start:end].sort()
    ratios.append(mean_per_doc(equals_previous(hashes)))
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in texts]
    )
    for characters in _CHARACTER_CLASSES:
        class_counts = byte_counts[:, list(characters.encode())].sum(axis=1)
        ratios.append(class_counts / np.maximum(byte_counts.sum(axis=1), 1))
    log_lengths = np.log1p([word_counts, mean_per_doc(words.ends - words.starts)])
    return np.vstack([log_lengths, ratios, np.sqrt(ratios)]).T.astype(np.float32)
