"""Document-level toxicity scoring with a bidirectional recurrent network.

The network is fitted on a bounded sample of the labelled documents. It is only a few kilobytes, so
it ships in the task closure. Scoring covers every overlapping window of every text and requires no
shuffle.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from tiffin.llm.recurrent import sigmoid
from tiffin.llm.toxicity_model import NetworkSettings, ToxicityModel
from tiffin.llm.words import iter_text_chunks
from tiffin.storage import materialize_as_table


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model and a log-odds offset that corrects for unequal class sampling rates."""

    model: ToxicityModel
    offset: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_bytes: int = 12 * 2**20,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "ToxicityClassifier":
        """Train on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the full texts in ``docs``.

        Uses a seeded sample of at most ``max_examples`` distinct texts and ``max_bytes`` bytes per
        class. Null labels and ids are ignored, and conflicting labels resolve to toxic. With no
        labels or only one class, every text gets the same score.
        """
        valid_labels = (
            labels.filter(col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
        )
        text = coalesce("text", lit(""))
        text_hash = xxhash64(lit(settings.seed), text).alias("draw")
        doc_sizes = docs.select("doc_id", text_hash, octet_length(text).alias("bytes"))
        examples = materialize_as_table(
            doc_sizes.join(valid_labels, "doc_id")
            .groupBy("draw", "bytes")
            .agg(F.max("toxic").alias("toxic")),
            "examples",
        )
        clean_sample, toxic_sample = (
            _take_bounded_sample(
                examples.filter(col("toxic") == label), max_examples, max_bytes
            )
            for label in (0, 1)
        )
        texts = docs.select(text_hash, text.cast("binary").alias("text"))
        sample = texts.join(broadcast(clean_sample.union(toxic_sample)), "draw")
        model, sample_counts = _train_on_executor(
            sample.select("draw", "text", "toxic").distinct(), settings
        )
        total_counts = dict(examples.groupBy("toxic").count().collect())
        sampling_rates = [
            (sample_counts[label] + 1) / (total_counts.get(label, 0) + 1)
            for label in (0, 1)
        ]
        return cls(model, math.log(sampling_rates[0] / sampling_rates[1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column: the toxicity probability of each text's highest-scoring window.

        Only the text is used. A null or empty text scores like a window of neutral words. Duplicate
        rows are kept, empty input returns an empty result, and an input column named ``score`` is
        replaced.
        """
        return docs.withColumn("score", self._scores())

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(self._scores() < threshold)

    def _scores(self) -> Column:
        def score_batch(column: pa.Array) -> pa.Array:
            logits = np.concatenate(
                [self.model.logits(texts) for _, texts in iter_text_chunks(column)]
            )
            return pa.array(sigmoid(logits.astype(float) + self.offset))

        return arrow_udf(score_batch, "double")("text")


def _take_bounded_sample(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample the examples with the smallest hashes, within both the row and byte limits."""
    candidates = (
        examples.filter(col("bytes") <= max_bytes).orderBy("draw").limit(max_examples)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    return candidates.withColumn("used", cumulative_bytes).filter(
        col("used") <= max_bytes
    )


def _train_on_executor(
    sample: DataFrame, settings: NetworkSettings
) -> tuple[ToxicityModel, np.ndarray]:
    """Train on a bounded sample and return the model and the sample's class counts.

    Training needs many times the sample's size in memory, so it runs on an executor and only the
    fitted parameters and counts are collected to the driver.
    """

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        labels = np.array([toxic for _, _, toxic in rows], int)
        model = ToxicityModel.fit([text for _, text, _ in rows], labels, settings)
        payload = (
            model.words,
            model.grams,
            model.weights,
            np.bincount(labels, minlength=2),
        )
        yield pa.record_batch({"learnt": [pickle.dumps(payload)]})

    results = sample.repartition(1).mapInArrow(train, "learnt binary").collect()
    # Spark runs no task for an empty sample, so fall back to training on the driver.
    (result,) = results or next(train([])).to_pylist()
    *model_params, sample_counts = pickle.loads(result["learnt"])
    return ToxicityModel(settings, *model_params), sample_counts
