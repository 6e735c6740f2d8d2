"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

Implements fastText (Joulin et al., *Bag of Tricks for Efficient Text Classification*, 2017).
Subwords are the byte n-grams (n = 2, 3, 4) of each word, padded with a space on both sides.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barmill.llm.arrays import log_sum_exp
from barmill.llm.frames import apply_text_udf, text_bytes, unwrap_docs, wrap_docs
from barmill.llm.sampling import balanced_sample

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_HASH_BITS = 16
_DIMENSIONS = 16
_SPACE_BYTE = ord(" ")
_CASE_FOLD_TABLE = bytes(
    v if v > 127 or chr(v).isalpha() else _SPACE_BYTE for v in range(256)
).lower()
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 14
_PASSAGE_SUBWORDS = (16, 1024)
_MIN_STEPS, _LEARNING_RATE = 20_000, 0.5
_CALIBRATION_DIVISOR = 5


class LanguageClassifier(NamedTuple):
    """A fitted language classifier with logits scaled by ``sharpness * n_subwords ** growth``."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def log_probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return calibrated log probabilities from mean embeddings.

        Length is capped so that confidence is not extrapolated beyond the calibrated range.
        """
        scale = self.sharpness * n_subwords.clip(1, _PASSAGE_SUBWORDS[1]) ** self.growth
        logits = mean_embeddings @ self.weights * scale[:, None]
        return logits - log_sum_exp(logits)[:, None]


def fit_language_classifier(
    docs: DataFrame, max_rows: int = 4000, max_bytes: int = 8 << 20, seed: int = 0
) -> LanguageClassifier:
    """Fit a classifier that predicts ``lang`` from ``text``.

    Uses a sample capped at ``max_rows`` and ``max_bytes``, ignoring rows with no language label or
    no letters. Sampled texts are split into passages of varying length. Every fifth text of each
    language is held out for probability calibration, and the rest are used for training.
    """
    examples = docs.selectExpr("string(lang) AS label", "text").filter(
        col("text").rlike(_LETTER_PATTERN)
    )
    sample = balanced_sample(examples, max_rows, max_bytes)
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = LanguageClassifier(
        languages.tolist() or [UNDETERMINED],
        np.zeros((1 << _HASH_BITS, _DIMENSIONS), np.float32),
        rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages) or 1)).astype(
            np.float32
        ),
    )
    train_set = []
    calibration_set = []
    label_counts = np.zeros(len(languages), int)
    for text, label in zip(sample["text"].to_pylist(), labels):
        label_counts[label] += 1
        split = (
            train_set if label_counts[label] % _CALIBRATION_DIVISOR else calibration_set
        )
        split += [(passage, label) for passage in _split_passages(text, rng)]
    if len(languages) > 1:
        _train_sgd(model, train_set, rng)
    return _calibrate(model, calibration_set) if calibration_set else model


def identify_languages(
    docs: DataFrame, model: LanguageClassifier, min_probability: float = 0.65
) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, a calibrated ``score`` and ``rejected``.

    Predictions scoring below ``min_probability`` are rejected. Ties are broken alphabetically by
    language. Texts that are null or contain no letters are labelled ``und``, scored 0 and rejected,
    as are all texts if the model had no training data. Rows are classified independently, so
    duplicate rows get the same result. Empty input returns an empty DataFrame.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        sums = np.zeros((len(batch), _DIMENSIONS))
        counts = np.zeros(len(batch))
        for row, text in enumerate(batch["text"].to_pylist()):
            for subwords in _hash_subwords(text or b""):
                sums[row] += np.ones(len(subwords), np.float32) @ model.embeddings.take(
                    subwords, 0
                )
                counts[row] += len(subwords)
        log_probs = model.log_probabilities(sums / counts.clip(1)[:, None], counts)
        languages = pa.array(model.languages).take(log_probs.argmax(axis=1))
        return {"language": languages, "score": np.exp(log_probs.max(axis=1))}

    prediction = apply_text_udf(
        predict, "language string, score double", text=text_bytes()
    )
    is_known = col("doc.text").rlike(_LETTER_PATTERN) & (
        col("best.language") != UNDETERMINED
    )
    return unwrap_docs(
        wrap_docs(docs).withColumn("best", prediction),
        lang_pred=when(is_known, col("best.language")).otherwise(UNDETERMINED),
        score=when(is_known, col("best.score")).otherwise(0.0),
        rejected=when(is_known, col("best.score") < min_probability).otherwise(True),
    )


def _hash_subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield subword hashes in text order, in chunks of bounded size."""
    padded = np.frombuffer(b" " + text.translate(_CASE_FOLD_TABLE) + b"   ", np.uint8)
    for start in range(0, len(text) + 1, _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + 3].astype(np.uint32)
        size = len(chunk) - 3
        is_letter = chunk != _SPACE_BYTE
        ngrams = np.empty((size, 3), np.uint32)
        in_word = np.empty((size, 3), bool)
        ngrams[:, 0], in_word[:, 0] = (
            chunk[:-3] << 8 | chunk[1:-2],
            is_letter[:-3] | is_letter[1:-2],
        )
        ngrams[:, 1], in_word[:, 1] = ngrams[:, 0] << 8 | chunk[2:-1], is_letter[1:-2]
        ngrams[:, 2], in_word[:, 2] = (
            ngrams[:, 1] << 8 | chunk[3:],
            is_letter[1:-2] & is_letter[2:-1],
        )
        yield (ngrams[in_word] * _HASH_FACTOR >> 32 - _HASH_BITS).astype(np.uint16)


def _split_passages(text: bytes, rng: np.random.Generator) -> list[np.ndarray]:
    """Split all of a text's subwords into passages with log-uniformly distributed lengths."""
    subwords = np.concatenate(list(_hash_subwords(text)))
    max_splits = len(subwords) // _PASSAGE_SUBWORDS[0]
    split_points = (
        np.exp(rng.uniform(*np.log(_PASSAGE_SUBWORDS), max_splits)).astype(int).cumsum()
    )
    return np.split(subwords, split_points[split_points < len(subwords)])


def _train_sgd(
    model: LanguageClassifier, passages: list, rng: np.random.Generator
) -> None:
    """Minimise cross-entropy in place with per-passage SGD, decaying the learning rate to zero."""
    n_steps = max(_MIN_STEPS, len(passages))
    for step, index in enumerate(np.resize(rng.permutation(len(passages)), n_steps)):
        subwords, label = passages[index]
        subword_ids, counts = np.unique(subwords, return_counts=True)
        frequencies = counts.astype(np.float32) / len(subwords)
        embeddings = model.embeddings.take(subword_ids, 0)
        mean_embedding = frequencies @ embeddings
        logits = mean_embedding @ model.weights
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[label] -= 1
        errors *= _LEARNING_RATE * (1 - step / n_steps)
        model.embeddings[subword_ids] = embeddings - frequencies[:, None] * (
            model.weights @ errors
        )
        model.weights[:] -= mean_embedding[:, None] * errors


def _calibrate(model: LanguageClassifier, passages: list) -> LanguageClassifier:
    """Grid-search for the logit scaling that maximises the likelihood of the held-out labels.

    Labels are smoothed as in Platt scaling, to avoid overconfidence if every prediction is correct.
    """
    bags, labels = zip(*passages)
    mean_embeddings = np.array([model.embeddings[bag].mean(axis=0) for bag in bags])
    lengths = np.array([len(bag) for bag in bags])
    n_classes = len(model.languages)
    targets = (np.eye(n_classes)[list(labels)] * len(bags) + 1) / (
        len(bags) + n_classes
    )
    candidates = (
        model._replace(
            sharpness=scale / np.median(lengths) ** exponent, growth=exponent
        )
        for scale, exponent in product(
            np.geomspace(1 / 4, 16, 25), np.linspace(0, 1, 5)
        )
    )
    return max(
        candidates,
        key=lambda m: np.sum(targets * m.log_probabilities(mean_embeddings, lengths)),
    )
