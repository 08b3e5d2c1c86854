"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed a single ReLU hidden layer. The output is a two-level hierarchical softmax:
tokens are arranged in a square grid, and the network predicts the row, then the column given the row.
This yields an exact distribution over ``side ** 2`` tokens with only ``2 * side`` outputs.

Arrays have features on the first axis and examples on the last, which makes sums over features fast in NumPy.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets

_STRIP_TOKENS = 32
_STRIPS_PER_STEP = 64


class _Weights(NamedTuple):
    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    row_bias: np.ndarray
    column_bias_by_row: np.ndarray


class _ForwardPass(NamedTuple):
    context: np.ndarray
    hidden: np.ndarray
    probabilities: np.ndarray
    rows: np.ndarray
    # Indices of the target row and target column in the flattened probabilities.
    answers: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture. Parameters are passed as a single flat vector so that they can be averaged."""

    radius: int = 2
    side: int = 32
    embedding_size: int = 16
    hidden_size: int = 32

    @property
    def n_tokens(self) -> int:
        """Vocabulary size. Also the ID of the padding token used beyond document boundaries."""
        return self.side**2

    def initial_parameters(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize the parameters so that the network predicts the unigram distribution."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self._weights(parameters)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        weights.hidden[:] = rng.normal(
            0, math.sqrt(2 / weights.hidden.shape[1]), weights.hidden.shape
        )
        grid = token_counts.reshape(self.side, self.side) + 1e-9
        weights.row_bias[:, 0] = np.log(grid.sum(axis=1) / grid.sum())
        weights.column_bias_by_row[:] = np.log(grid.T / grid.sum(axis=1))
        return parameters

    def strips(
        self, tokens: np.ndarray, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack documents into strips: fixed-length sequences with ``radius`` context tokens on each side.

        Returns the strips, one per column, and each token's position in the packed sequence.
        """
        positions = np.arange(len(tokens)) + self.radius * np.repeat(
            np.arange(len(doc_lengths)), doc_lengths
        )
        n_strips = (len(tokens) + self.radius * len(doc_lengths)) // _STRIP_TOKENS + 1
        padded_tokens = np.full(
            n_strips * _STRIP_TOKENS + 2 * self.radius, self.n_tokens
        )
        padded_tokens[positions + self.radius] = tokens
        windows = np.lib.stride_tricks.sliding_window_view(
            padded_tokens, _STRIP_TOKENS + 2 * self.radius
        )
        return windows[::_STRIP_TOKENS].T, positions

    def log_probabilities(
        self, parameters: np.ndarray, tokens: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token given its context within the same document."""
        weights, (strips, positions), log_probs = (
            self._weights(parameters),
            self.strips(tokens, doc_lengths),
            [],
        )
        for start in range(0, strips.shape[1], _STRIPS_PER_STEP):
            result = self._forward(weights, strips[:, start : start + _STRIPS_PER_STEP])
            target_probs = np.maximum(
                result.probabilities.ravel()[result.answers], np.finfo(np.float32).tiny
            )
            log_probs.append(
                np.log(target_probs).sum(axis=0).reshape(_STRIP_TOKENS, -1).T
            )
        return np.concatenate(log_probs).ravel()[positions]

    def trained(
        self,
        parameters: np.ndarray,
        batches: Iterable[np.ndarray],
        lr: float,
        seed: int,
    ) -> np.ndarray:
        """Run one epoch of Adam, shuffling the strips within each batch, and return the updated parameters."""
        rng = np.random.default_rng(seed)
        parameters = parameters.copy()
        steps = 0
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for strips in batches:
            order = rng.permutation(strips.shape[1])
            for minibatch_indices in np.array_split(
                order, math.ceil(len(order) / _STRIPS_PER_STEP)
            ):
                # The epsilon stops moments with zero gradient from decaying into subnormal floats, which are slow.
                gradient = self.gradient(
                    parameters, strips[:, minibatch_indices]
                ) + np.float32(1e-15)
                steps += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                bias_corrected_lr = lr * math.sqrt(1 - 0.99**steps) / (1 - 0.9**steps)
                parameters -= (
                    bias_corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-6)
                )
        return parameters

    def gradient(self, parameters: np.ndarray, strips: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of the non-padding tokens in the strips."""
        weights = self._weights(parameters)
        flat_grads = np.zeros_like(parameters)
        grads = self._weights(flat_grads)
        result = self._forward(weights, strips)
        is_token = self._targets(strips) < self.n_tokens
        grad_logits = result.probabilities
        grad_logits.ravel()[result.answers] -= 1
        grad_logits *= (is_token / max(is_token.sum(), 1)).astype(grad_logits.dtype)

        grads.output[:] = grad_logits @ result.hidden.T
        grads.row_bias[:, 0] = grad_logits[: self.side].sum(axis=1)
        grads.column_bias_by_row[:] = (
            grad_logits[self.side :]
            @ np.eye(self.side, dtype=grad_logits.dtype)[result.rows]
        )
        grad_hidden = (weights.output.T @ grad_logits) * (result.hidden > 0)
        grads.hidden[:] = grad_hidden @ result.context.T
        grads.hidden_bias[:, 0] = grad_hidden.sum(axis=1)

        grad_context = (weights.hidden.T @ grad_hidden).reshape(
            2 * self.radius, self.embedding_size, _STRIP_TOKENS, -1
        )
        grad_embedded = np.zeros(
            (self.embedding_size, *strips.shape), grad_logits.dtype
        )
        for shift, grad_slice in zip(self._shifts(), grad_context):
            grad_embedded[:, shift : shift + _STRIP_TOKENS] += grad_slice
        tokens = strips.ravel()
        for grad_feature, grad_slice in zip(grads.embedding, grad_embedded):
            grad_feature[:] = np.bincount(tokens, grad_slice.ravel(), len(grad_feature))
        return flat_grads

    def _forward(self, weights: _Weights, strips: np.ndarray) -> _ForwardPass:
        rows, columns = np.divmod(self._targets(strips) % self.n_tokens, self.side)
        embedded = np.take(weights.embedding, strips, axis=1)
        context_embeddings = [
            embedded[:, shift : shift + _STRIP_TOKENS] for shift in self._shifts()
        ]
        context = np.concatenate(context_embeddings).reshape(-1, len(rows))
        hidden = np.maximum(weights.hidden @ context + weights.hidden_bias, 0)

        outputs = weights.output @ hidden
        softmaxes = outputs.reshape(2, self.side, -1)
        softmaxes[0] += weights.row_bias
        softmaxes[1] += np.take(weights.column_bias_by_row, rows, axis=1)
        softmaxes -= softmaxes.max(axis=1, keepdims=True)
        np.exp(softmaxes, out=softmaxes)
        softmaxes /= softmaxes.sum(axis=1, keepdims=True)
        target_indices = np.stack((rows, self.side + columns)) * len(rows) + np.arange(
            len(rows)
        )
        return _ForwardPass(context, hidden, outputs, rows, target_indices)

    def _targets(self, strips: np.ndarray) -> np.ndarray:
        return strips[self.radius : self.radius + _STRIP_TOKENS].ravel()

    def _shifts(self) -> list[int]:
        """Return the context offsets within a window, excluding the masked center position."""
        return [shift for shift in range(2 * self.radius + 1) if shift != self.radius]

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.embedding_size, self.n_tokens + 1),
            (self.hidden_size, 2 * self.radius * self.embedding_size),
            (self.hidden_size, 1),
            (2 * self.side, self.hidden_size),
            (self.side, 1),
            (self.side, self.side),
        ]

    def _weights(self, parameters: np.ndarray) -> _Weights:
        shapes = self._shapes()
        parts = np.split(
            parameters, lengths_to_offsets([math.prod(shape) for shape in shapes])[1:-1]
        )
        return _Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))
