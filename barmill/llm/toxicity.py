"""Toxicity scoring with a positive-unlabelled (PU) classifier.

The unlabelled data is a mixture with a known toxic class prior. The negative-class risk is therefore
estimated as the negative-label loss on unlabelled texts minus the prior times that loss on toxic
texts. An estimate below zero indicates overfitting and is corrected by gradient ascent (Kiryo et
al., *Positive-Unlabeled Learning with Non-Negative Risk Estimator*, 2017).

The model is linear in the log counts of words and their stems, so an insult matches in all its
inflected forms, scores higher when repeated, and is not diluted by surrounding clean text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barmill.llm.arrays import mix64, segment_ids, lookup_sorted, run_offsets, sigmoid
from barmill.llm.frames import apply_text_udf, text_bytes, unwrap_docs, wrap_docs
from barmill.llm.sampling import balanced_sample
from barmill.llm.texts import ALPHANUMERIC, Texts, slice_batches

_STEM_BYTES = range(3, 9)
_TEXT_BITS = 24
_MAX_TERMS = 2048
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
_STEPS, _LEARNING_RATE = 600, 0.1
_L1_PENALTY = 0.1


class ToxicityClassifier(NamedTuple):
    """Linear model holding the sorted hashes of the selected terms, their weights and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class _Counts(NamedTuple):
    """Sparse document-term matrix with ``size`` rows and ``log2(1 + count)`` values."""

    size: int
    texts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch], terms: np.ndarray) -> "_Counts":
        num_docs, coords = 0, [np.zeros(0, np.int64)]
        for batch in slice_batches(batches):
            doc_ids, hashes = _hash_terms(batch)
            columns = lookup_sorted(terms, hashes)
            coords.append((doc_ids + num_docs << 32 | columns)[columns >= 0])
            num_docs += len(batch)
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        return cls(num_docs, *np.divmod(coords, 1 << 32), np.log2(1 + counts))

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        products = weights[self.columns] * self.values
        return sigmoid(bias + np.bincount(self.texts, products, self.size))

    def mean_score(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean negative-label sigmoid loss and its gradient w.r.t. weights and bias."""
        scores = self.scores(params[:-1], params[-1])
        logit_grad = scores * (1 - scores) / self.size
        weight_grad = np.bincount(
            self.columns, logit_grad[self.texts] * self.values, len(params) - 1
        )
        return scores.mean(), np.append(weight_grad, logit_grad.sum())


def fit_toxicity_classifier(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
) -> ToxicityClassifier:
    """Train on the ``text`` of both tables; ``prior`` is the toxic fraction of ``unlabelled``.

    The model is fitted on a sample of at most ``max_rows`` and ``max_bytes``, half from each table.
    Null and empty texts are ignored. If either table has no usable text, the model always predicts
    the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be between 0 and 1")
    examples = toxic.select(lit(True).alias("label"), "text")
    examples = examples.union(unlabelled.select(lit(False), "text"))
    sample = balanced_sample(examples, max_rows, max_bytes)
    is_toxic = sample["label"].to_numpy()
    return _fit(
        sample.filter(is_toxic),
        sample.filter(~is_toxic),
        min(max(prior, 1e-6), 1 - 1e-6),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``, and a binary ``predicted`` label.

    ``predicted`` is 1 when the score is at least ``threshold``. Null and empty texts score the same
    as texts with no model terms. Rows are scored independently, so duplicates get the same score
    and empty input returns empty output.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        return {
            "score": _Counts.of([batch], model.terms).scores(model.weights, model.bias)
        }

    scored = wrap_docs(docs).withColumn(
        "found", apply_text_udf(predict, "score double", text=text_bytes())
    )
    return unwrap_docs(
        scored, "found.score", predicted=(col("found.score") >= threshold).cast("int")
    )


def _hash_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and 40-bit hash of every word and each of its prefix stems."""
    words = Texts.of(batch["text"]).lowered().words(ALPHANUMERIC)
    doc_ids = [segment_ids(words.bounds)]
    hashes = [words.hashes()]
    lengths = words.ends - words.starts
    prefixes = words.texts.octets(words.starts, lengths)
    for stem_len in _STEM_BYTES:
        doc_ids.append(doc_ids[0][lengths > stem_len])
        hashes.append(
            mix64(prefixes[lengths > stem_len] & (256**stem_len - 1), seed=stem_len)
        )
    return np.concatenate(doc_ids), np.concatenate(hashes) >> _TEXT_BITS


def _fit(toxic: pa.Table, unlabelled: pa.Table, prior: float) -> ToxicityClassifier:
    """Minimise the non-negative PU risk with Adam, using non-negative, L1-regularised weights."""
    bias = float(np.log(prior / (1 - prior)))
    if not len(toxic) or not len(unlabelled):
        return ToxicityClassifier(np.zeros(0, np.uint64), np.zeros(0), bias)
    terms, llr = _select_informative_terms(toxic, unlabelled, prior)
    positives, mixture = (
        _Counts.of(table.to_batches(), terms) for table in (toxic, unlabelled)
    )
    penalty = np.append(
        _L1_PENALTY * prior / len(toxic) * _MIN_LOG_LIKELIHOOD_RATIO / llr, 0
    )
    params = np.append(np.zeros(len(terms)), bias)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        toxic_loss, toxic_grad = positives.mean_score(params)
        unlabelled_loss, unlabelled_grad = mixture.mean_score(params)
        clean_grad = unlabelled_grad - prior * toxic_grad
        is_overfitted = unlabelled_loss < prior * toxic_loss
        grad = penalty + (
            -clean_grad if is_overfitted else clean_grad - prior * toxic_grad
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += max(0.01, 1 / step) * (grad**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        params[:-1] = params[:-1].clip(0)
    is_nonzero = params[:-1] > 0
    return ToxicityClassifier(
        terms[is_nonzero], params[:-1][is_nonzero], float(params[-1])
    )


def _select_informative_terms(
    toxic: pa.Table, unlabelled: pa.Table, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms estimated to occur mostly in toxic texts, with log-likelihood ratios."""
    (terms, toxic_freq), (other_terms, other_freq) = _document_frequencies(
        toxic
    ), _document_frequencies(unlabelled)
    unlabelled_freq = np.append(other_freq, 0)[lookup_sorted(other_terms, terms)]
    toxic_rate = toxic_freq / len(toxic)
    unlabelled_rate = (unlabelled_freq + 0.5) / len(unlabelled)
    pooled_rate = (toxic_freq + unlabelled_freq + 0.5) / (len(toxic) + len(unlabelled))
    llr = toxic_freq * np.log(toxic_rate / pooled_rate)
    llr += (unlabelled_freq + 0.5) * np.log(unlabelled_rate / pooled_rate)
    candidates = np.flatnonzero(
        (llr >= _MIN_LOG_LIKELIHOOD_RATIO) & (2 * prior * toxic_rate >= unlabelled_rate)
    )
    selected = np.sort(
        candidates[np.argsort(-llr[candidates], kind="stable")[:_MAX_TERMS]]
    )
    return terms[selected], llr[selected]


def _document_frequencies(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms and their document frequencies, counted one batch slice at a time."""
    partial_counts = []
    for doc_ids, hashes in map(_hash_terms, slice_batches(table.to_batches())):
        pairs = np.sort(hashes << _TEXT_BITS | doc_ids.astype(np.uint64))
        partial_counts.append(
            np.unique(pairs[run_offsets(pairs)[:-1]] >> _TEXT_BITS, return_counts=True)
        )
    terms, counts = map(np.concatenate, zip(*partial_counts))
    terms, inverse = np.unique(terms, return_inverse=True)
    return terms, np.bincount(inverse, counts)
