"""Log-bilinear trigram language model trained with noise-contrastive estimation (NCE).

Each context embedding is multiplied by a position-specific matrix, and the results are summed into
a predicted embedding. A symbol's score is the dot product of that prediction and its target
embedding (Mnih and Teh, *A fast and simple algorithm for training neural probabilistic language
models*, 2012).
"""

import math

import numpy as np

from barmill.llm.arrays import sizes_to_offsets, log_sum_exp, run_offsets, sigmoid

CONTEXT_SIZE = 2
_DIMENSIONS = 16
_NOISE_SAMPLES = 8
_NOISE_GROUP_SIZE = 32
_LEARNING_RATE = 0.1
_SCORES_PER_CHUNK = 1 << 22


class LogBilinear:
    """A model whose parameters are views into a flat ``state`` that tasks can exchange and average.

    ``noise_probs`` is the unigram distribution over symbols. Scores are added to its logarithm, so
    an untrained model approximates that distribution. Contexts may also contain -1, the
    start-of-text padding symbol. The second half of ``state`` holds Adagrad's accumulated squared
    gradients.
    """

    def __init__(self, noise_probs: np.ndarray, state: np.ndarray | None = None):
        vocab_size = len(noise_probs)
        shapes = [
            (vocab_size + 1, _DIMENSIONS),
            (CONTEXT_SIZE, _DIMENSIONS, _DIMENSIONS),
            (vocab_size, _DIMENSIONS),
            (vocab_size,),
        ]
        offsets = sizes_to_offsets([math.prod(shape) for shape in shapes])
        self.noise = noise_probs
        self.state = np.array(
            np.ones(2 * offsets[-1]) if state is None else state, np.float32
        )
        self._parameters, self._squares = np.split(self.state, 2)
        views_and_shapes = zip(np.split(self._parameters, offsets[1:-1]), shapes)
        self._sources, self._positions, self._targets, self._biases = (
            view.reshape(shape) for view, shape in views_and_shapes
        )
        if state is None:
            self._parameters[:] = np.random.default_rng(0).normal(0, 0.05, offsets[-1])
            self._positions[:], self._biases[:] = np.eye(_DIMENSIONS), 0

    def train(
        self, ngrams: np.ndarray, batch_size: int, rng: np.random.Generator
    ) -> None:
        """Train for one shuffled epoch. Each row of ``ngrams`` is a context followed by its target."""
        n_groups = math.ceil(len(ngrams) / _NOISE_GROUP_SIZE)
        shuffled = ngrams[
            np.resize(rng.permutation(len(ngrams)), (n_groups, _NOISE_GROUP_SIZE))
        ]
        noise_ids = rng.choice(
            len(self.noise), (n_groups, _NOISE_SAMPLES), p=self.noise
        )
        groups_per_batch = max(1, batch_size // _NOISE_GROUP_SIZE)
        for start in range(0, n_groups, groups_per_batch):
            self._step(
                shuffled[start : start + groups_per_batch],
                noise_ids[start : start + groups_per_batch],
            )

    def log_normalisers(self) -> np.ndarray:
        """Compute the softmax log normaliser for every context using batched matrix products."""
        lag2_proj, lag1_proj = self._sources @ self._positions
        base_logits = self._biases + np.log(self.noise, dtype=np.float32)
        predictions = (lag2_proj[:, None] + lag1_proj).reshape(-1, _DIMENSIONS)
        batches = np.array_split(
            predictions, 1 + len(predictions) * len(base_logits) // _SCORES_PER_CHUNK
        )
        log_sums = [
            log_sum_exp(batch @ self._targets.T + base_logits) for batch in batches
        ]
        return np.concatenate(log_sums).reshape(len(lag2_proj), len(lag1_proj))

    def log_probabilities(
        self, ngrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each n-gram's target symbol given its context."""
        lag2_ids, lag1_ids, target_ids = ngrams.T
        scores = np.einsum(
            "nd,nd->n", self._predictions(ngrams), self._targets.take(target_ids, 0)
        )
        return (
            scores
            + (self._biases + np.log(self.noise))[target_ids]
            - log_normalisers[lag2_ids, lag1_ids]
        )

    def _predictions(self, ngrams: np.ndarray) -> np.ndarray:
        lag2_proj, lag1_proj = self._sources @ self._positions
        return lag2_proj.take(ngrams[..., 0], 0) + lag1_proj.take(ngrams[..., 1], 0)

    def _step(self, ngrams: np.ndarray, noise_ids: np.ndarray) -> None:
        """Take one Adagrad step on the NCE objective, sharing noise samples within each group."""
        target_ids = ngrams[..., CONTEXT_SIZE]
        log_k = math.log(_NOISE_SAMPLES)
        predictions = self._predictions(ngrams)
        pos_embeddings = self._targets.take(target_ids, 0)
        neg_embeddings = self._targets.take(noise_ids, 0)
        pos_scores = (
            np.einsum("gnd,gnd->gn", predictions, pos_embeddings)
            + self._biases[target_ids]
        )
        neg_scores = (
            predictions @ neg_embeddings.transpose(0, 2, 1)
            + self._biases[noise_ids][:, None]
        )
        pos_grad = sigmoid(log_k - pos_scores)[..., None]
        neg_grad = -sigmoid(neg_scores - log_k)

        vocab_size = len(self.noise)
        prediction_grad = pos_grad * pos_embeddings + neg_grad @ neg_embeddings
        context_grad = np.array(
            [
                _sum_by_symbol(ngrams[..., i], prediction_grad, vocab_size + 1)
                for i in (0, 1)
            ]
        )
        param_grads = (
            (context_grad @ self._positions.transpose(0, 2, 1)).sum(axis=0),
            self._sources.T @ context_grad,
            _sum_by_symbol(target_ids, pos_grad * predictions, vocab_size)
            + _sum_by_symbol(
                noise_ids, neg_grad.transpose(0, 2, 1) @ predictions, vocab_size
            ),
            _sum_by_symbol(target_ids, pos_grad, vocab_size)
            + _sum_by_symbol(noise_ids, neg_grad.sum(axis=1), vocab_size),
        )
        flat_grad = np.concatenate([grad.ravel() for grad in param_grads])
        self._squares += flat_grad**2
        self._parameters += _LEARNING_RATE * flat_grad / np.sqrt(self._squares)


def _sum_by_symbol(
    symbols: np.ndarray, rows: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Sum ``rows`` grouped by symbol, returning one row for each of the ``vocab_size`` symbols."""
    symbols = symbols.ravel()
    order = np.argsort(symbols, kind="stable")
    rows = rows.reshape(len(order), -1).take(order, 0)
    group_starts = run_offsets(symbols[order])[:-1]
    sums = np.zeros((vocab_size, rows.shape[1]), np.float32)
    sums[symbols[order[group_starts]]] = np.add.reduceat(rows, group_starts)
    return sums
