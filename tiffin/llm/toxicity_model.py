"""Toxicity classifier: text encoding into sliding windows of word vectors, and model training.

Each word vector concatenates a word embedding with pooled character n-gram embeddings, so inflected
and misspelt forms share parameters. A text's score is the maximum over its windows. Labels are per
text (multiple-instance learning), so training alternates between selecting each text's top-scoring
window and training on the selected windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tiffin.llm.recurrent import Adam, Parameters, ForwardPass, init_parameters, sigmoid
from tiffin.llm.words import Words, splitmix64, concat_ranges

_NGRAM_BYTES = (5, 8)
_WINDOW_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters.

    Windows have ``window`` words and start every ``stride`` words. A word or n-gram gets its own
    embedding if the log-likelihood ratio of its association with the toxic label reaches
    ``min_evidence``. Words that occur in at least ``common_share`` of the texts also get one, to
    provide context. All other words share an out-of-vocabulary embedding. The maximum window score
    grows with the window count by chance alone, so a text's logit is reduced by ``length_discount``
    times the log of that count.
    """

    window: int = 32
    stride: int = 26
    embedding: int = 4
    hidden: int = 8
    min_evidence: float = 10.0
    common_share: float = 0.5
    length_discount: float = 0.5
    phases: int = 4
    steps_per_phase: int = 100
    batch: int = 96
    learning_rate: float = 0.01
    dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class _Windows:
    """Start and end word indices of each window, and the range of windows for each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(cls, word_bounds: np.ndarray, settings: NetworkSettings) -> "_Windows":
        """Build sliding windows covering every word. A text with no words gets one empty window."""
        overflow = np.maximum(np.diff(word_bounds) - settings.window, 0)
        counts = 1 - (-overflow // settings.stride)
        offsets = settings.stride * concat_ranges(np.zeros_like(counts), counts)
        starts = np.repeat(word_bounds[:-1], counts) + offsets
        ends = np.minimum(starts + settings.window, np.repeat(word_bounds[1:], counts))
        return cls(starts, ends, np.append(0, np.cumsum(counts)))

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window."""
        return np.array(
            [a + scores[a:b].argmax() for a, b in zip(self.bounds, self.bounds[1:])]
        )


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as token IDs, with each token's row indices in the embedding tables."""

    words: Words
    spellings: np.ndarray
    windows: _Windows
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def batch(
        self, window_ids: np.ndarray | slice, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and a validity mask for the given windows, shaped (step, window)."""
        positions = self.windows.starts[window_ids] + np.arange(length)[:, None]
        mask = positions < self.windows.ends[window_ids]
        positions[~mask] = -1
        return self.spellings[positions], mask | ~mask[0]

    def grams_of(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``token_ids`` and the embedding row for each n-gram."""
        counts = self.gram_bounds[token_ids + 1] - self.gram_bounds[token_ids]
        rows = self.gram_rows[concat_ranges(self.gram_bounds[token_ids], counts)]
        return np.repeat(np.arange(len(token_ids)), counts), rows


@dataclass(frozen=True)
class _Spellings:
    """The distinct tokens in a batch of texts. ``numbers`` holds the token ID of each word."""

    words: Words
    numbers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "_Spellings":
        words = Words.bare(texts)
        return cls(words, *pd.factorize(words.hashes()))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ID and hash of every n-gram, including a space on each side of a word."""
        word_indices = np.empty(len(self.hashes), np.int64)
        word_indices[self.numbers] = np.arange(len(self.numbers))
        starts = self.words.starts[word_indices] - 1
        counts = np.maximum(self.words.ends[word_indices] + 2 - starts - size, 0)
        ngrams = self.words.bytes_at(concat_ranges(starts, counts), size)
        return np.repeat(np.arange(len(counts)), counts), splitmix64(ngrams)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network with its word and n-gram vocabularies."""

    settings: NetworkSettings
    words: pd.Index
    grams: pd.Index
    weights: Parameters

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: np.ndarray, settings: NetworkSettings
    ) -> "ToxicityModel":
        """Fit on texts labelled 0 or 1. If either class is missing, all texts get the same score."""
        rng = np.random.default_rng(settings.seed)
        word_log_odds, ngram_log_odds = _build_vocabulary(texts, labels, settings)
        weights = init_parameters(2 * settings.embedding, settings.hidden, rng)
        for name, log_odds in (
            ("words", np.append(0, word_log_odds)),
            ("grams", ngram_log_odds.to_numpy()),
        ):
            table = rng.normal(0, 0.02, (len(log_odds), settings.embedding))
            table[:, 0] += 0.1 * log_odds
            weights[name] = table.astype(np.float32)
        weights["output"][:] = 0
        weights["output_bias"][:] = np.log(
            (labels.sum() + 0.5) / ((1 - labels).sum() + 1)
        )
        model = cls(settings, word_log_odds.index, ngram_log_odds.index, weights)
        if 0 < labels.sum() < len(labels):
            model._train(texts, labels.astype(np.float32), rng)
        return model

    def logits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the log-odds that each text is toxic."""
        encoded = self._encode(texts)
        max_logits = np.maximum.reduceat(
            self._window_logits(encoded), encoded.windows.bounds[:-1]
        )
        return max_logits - self._discounts(encoded)

    def _discounts(self, encoded: _EncodedTexts) -> np.ndarray:
        counts = np.diff(encoded.windows.bounds)
        return self.settings.length_discount * np.log(counts, dtype=np.float32)

    def _encode(self, texts: Sequence[bytes]) -> _EncodedTexts:
        tokens = _Spellings.of(texts)
        ngram_token_ids, ngram_rows = [], []
        for size in _NGRAM_BYTES:
            token_ids, ngram_hashes = tokens.grams(size)
            rows = self.grams.get_indexer(ngram_hashes)
            ngram_token_ids.append(token_ids[rows >= 0])
            ngram_rows.append(rows[rows >= 0])
        ngram_token_ids = np.concatenate(ngram_token_ids)
        ngram_rows = np.concatenate(ngram_rows)
        # Reserve one extra token ID for padding. It also serves as the input for empty texts.
        num_tokens = len(tokens.hashes) + 1
        return _EncodedTexts(
            tokens.words,
            np.append(tokens.numbers, num_tokens - 1),
            _Windows.over(tokens.words.bounds, self.settings),
            np.append(self.words.get_indexer(tokens.hashes) + 1, 0),
            ngram_rows[np.argsort(ngram_token_ids, kind="stable")],
            np.append(0, np.cumsum(np.bincount(ngram_token_ids, minlength=num_tokens))),
        )

    def _vectors(self, encoded: _EncodedTexts, token_ids: np.ndarray) -> np.ndarray:
        token_indices, rows = encoded.grams_of(token_ids)
        pooled = np.tanh(
            _sum_by_group(token_indices, self.weights["grams"][rows], len(token_ids))
        )
        return np.hstack([self.weights["words"][encoded.word_rows[token_ids]], pooled])

    def _window_logits(self, encoded: _EncodedTexts) -> np.ndarray:
        vectors = self._vectors(encoded, np.arange(len(encoded.word_rows)))
        logits = []
        for start in range(0, len(encoded.windows.starts), _WINDOW_BATCH_SIZE):
            window_ids = slice(start, start + _WINDOW_BATCH_SIZE)
            token_ids, mask = encoded.batch(window_ids, self.settings.window)
            logits.append(
                ForwardPass(self.weights, vectors.take(token_ids, axis=0), mask).logits
            )
        return np.concatenate(logits)

    def _worst_windows(self, encoded: _EncodedTexts, trained: bool) -> list[bytes]:
        """Return each text's top-scoring window or, if untrained, the one with its most toxic word."""
        if trained:
            scores = self._window_logits(encoded)
        else:
            vectors = self._vectors(encoded, np.arange(len(encoded.word_rows)))
            token_ids, mask = encoded.batch(slice(None), self.settings.window)
            token_scores = vectors[:, 0] + vectors[:, self.settings.embedding]
            scores = (token_scores[token_ids] * mask).max(axis=0)
        top_windows = encoded.windows.highest(scores)
        words = encoded.words
        return [
            (
                words.data[words.starts[start] : words.ends[end - 1]].tobytes()
                if end > start
                else b""
            )
            for start, end in zip(
                encoded.windows.starts[top_windows], encoded.windows.ends[top_windows]
            )
        ]

    def _train(
        self, texts: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
    ):
        settings = self.settings
        optimiser = Adam(self.weights, tables=("words", "grams"))
        batches = [self._encode(batch) for batch in _split_into_batches(texts)]
        targets = np.stack(
            [labels, np.concatenate([self._discounts(batch) for batch in batches])]
        )
        for phase in range(settings.phases):
            top_windows = (
                self._worst_windows(batch, trained=phase > 0) for batch in batches
            )
            encoded = self._encode(
                [window for windows in top_windows for window in windows]
            )
            lr = settings.learning_rate * (1 - phase / settings.phases)
            for _ in range(settings.steps_per_phase):
                indices = rng.integers(len(labels), size=settings.batch)
                optimiser.step(
                    self._gradients(encoded, indices, *targets[:, indices], rng), lr
                )

    def _gradients(
        self,
        encoded: _EncodedTexts,
        window_ids: np.ndarray,
        labels: np.ndarray,
        length_penalties: np.ndarray,
        rng: np.random.Generator,
    ) -> Parameters:
        """Compute gradients of the mean cross-entropy loss over the given windows."""
        settings = self.settings
        dim = self.settings.embedding
        token_ids, mask = encoded.batch(window_ids, settings.window)
        vectors = self._vectors(encoded, token_ids.ravel())
        # Word embedding dropout forces the network to learn from character n-grams as well.
        # Randomly scaling whole vectors simulates unseen forms, which share only some n-grams.
        input_scale = np.ones_like(vectors)
        input_scale[rng.random(len(vectors)) < settings.dropout, :dim] = 0
        input_scale *= rng.uniform(0.5, 1, (len(vectors), 1)).astype(input_scale.dtype)
        inputs = (vectors * input_scale).reshape(*token_ids.shape, -1)
        forward = ForwardPass(self.weights, inputs, mask, learning=True)
        errors = sigmoid(forward.logits - length_penalties) - labels
        gradients, input_grads = forward.gradients(errors / len(labels))
        vector_grads = input_grads.reshape(vectors.shape) * input_scale
        pooled_grads = vector_grads[:, dim:] * (1 - vectors[:, dim:] ** 2)
        token_indices, ngram_rows = encoded.grams_of(token_ids.ravel())
        word_rows = encoded.word_rows[token_ids.ravel()]
        return gradients | {
            "words": _sum_by_group(
                word_rows, vector_grads[:, :dim], len(self.weights["words"])
            ),
            "grams": _sum_by_group(
                ngram_rows, pooled_grads[token_indices], len(self.weights["grams"])
            ),
        }


def _split_into_batches(values: Sequence) -> list[Sequence]:
    return [
        values[i : i + _TEXT_BATCH_SIZE]
        for i in range(0, len(values), _TEXT_BATCH_SIZE)
    ]


def _sum_by_group(
    groups: np.ndarray, vectors: np.ndarray, num_groups: int
) -> np.ndarray:
    columns = [np.bincount(groups, column, num_groups) for column in vectors.T]
    return np.stack(columns, axis=1).astype(vectors.dtype)


def _build_vocabulary(
    texts: Sequence[bytes], labels: np.ndarray, settings: NetworkSettings
) -> tuple[pd.Series, pd.Series]:
    """Select the words and n-grams to embed, and return the toxicity log-odds of each."""
    words, ngrams = _LabelCounter(), _LabelCounter()
    for batch, batch_labels in zip(
        _split_into_batches(texts), _split_into_batches(labels)
    ):
        tokens = _Spellings.of(batch)
        num_tokens = len(tokens.hashes)
        pairs = pd.unique(tokens.words.owners() * num_tokens + tokens.numbers)
        text_ids, token_ids = np.divmod(pairs, num_tokens)
        doc_freqs = np.bincount(
            2 * token_ids + batch_labels[text_ids], minlength=2 * num_tokens
        ).reshape(-1, 2)
        words.add(tokens.hashes, doc_freqs)
        for size in _NGRAM_BYTES:
            ngram_token_ids, ngram_hashes = tokens.grams(size)
            ngrams.add(ngram_hashes, doc_freqs[ngram_token_ids])
    common_threshold = max(settings.common_share * len(texts), 2)
    return words.leans(settings.min_evidence, common_threshold), ngrams.leans(
        settings.min_evidence, np.inf
    )


class _LabelCounter:
    """Occurrence counts per key for labels 0 and 1. Keys are kept sorted."""

    def __init__(self):
        self._keys = np.empty(0, np.uint64)
        self._counts = np.empty((0, 2), np.float32)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = _sum_by_group(inverse, counts, len(keys))
        positions = np.searchsorted(self._keys, keys)
        exists = np.searchsorted(self._keys, keys, "right") > positions
        self._counts[positions[exists]] += counts[exists]
        self._keys = np.insert(self._keys, positions[~exists], keys[~exists])
        self._counts = np.insert(
            self._counts, positions[~exists], counts[~exists], axis=0
        )

    def leans(self, min_evidence: float, common_threshold: float) -> pd.Series:
        counts = self._counts
        priors = (counts.sum(axis=0, dtype=float) + 0.5) / (counts.sum(dtype=float) + 1)
        is_frequent = counts.sum(axis=1) >= 2
        keys = self._keys[is_frequent]
        counts = counts[is_frequent]
        totals = counts.sum(axis=1, keepdims=True)
        log_likelihood_ratio = (
            counts * np.log(np.maximum(counts, 1) / (totals * priors))
        ).sum(axis=1)
        log_clean, log_toxic = np.log(counts / priors + 2).T
        is_predictive = (log_likelihood_ratio >= min_evidence) & (log_toxic > log_clean)
        in_vocab = is_predictive | (totals[:, 0] >= common_threshold)
        return pd.Series(
            ((log_toxic - log_clean) * is_predictive)[in_vocab], keys[in_vocab]
        )
