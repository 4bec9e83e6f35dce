"""A small byte-level convolutional network and its training loop (based on Kim, 2014).

Each window of bytes is embedded, convolved with filters of several widths, max-pooled per filter,
and passed through a softmax layer to produce class probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
STRIDE = 64
WINDOW_BYTES = STRIDE + max(FILTER_WIDTHS) - 1
EMBEDDING_DIM = 8
WINDOWS_PER_STEP = 64
LEARNING_RATE = 0.02


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a row of ``WINDOW_BYTES`` bytes per start offset, zero-padded from its end offset."""
    windows = sliding_window_view(
        np.append(data, np.zeros(WINDOW_BYTES, np.uint8)), WINDOW_BYTES
    )[starts]
    return windows * (np.arange(WINDOW_BYTES) < (ends - starts)[:, None])


@dataclass
class ByteCNN:
    """The model weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteCNN:
        """Create an untrained network with randomly initialized weights."""
        n_filters = filters_per_width * len(FILTER_WIDTHS)
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
            rng.normal(0, 0.2, (max(FILTER_WIDTHS) * EMBEDDING_DIM, n_filters))
            * _filter_mask(n_filters),
            np.zeros(n_filters),
            rng.normal(0, 0.1, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            batch_slice = slice(start, start + WINDOWS_PER_STEP)
            self._convolve(windows[batch_slice])[2].max(axis=0, out=pooled[batch_slice])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight, in field order."""
        ngrams, patches, feature_maps = self._convolve(windows)
        window_idx = np.arange(len(windows))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        selected_bytes = ngrams[max_positions, window_idx].ravel()
        grad_filters = np.einsum(
            "wfp,wf->pf", patches[max_positions, window_idx], grad_pooled
        )
        return [
            np.column_stack(
                [np.bincount(selected_bytes, column, 256) for column in grad_patches.T]
            ),
            grad_filters * _filter_mask(len(self.filter_bias)),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def train(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train on (windows, labels) batches with Adam (Kingma and Ba, 2015) and linear decay."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = LEARNING_RATE * (1 - step / (steps + 1)) * bias_correction
            gradients = self.gradients(*next_batch())
            for weight, m, v, gradient in zip(
                weights, first_moments, second_moments, gradients
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and feature maps, indexed by (position, window)."""
        ngrams = sliding_window_view(windows.T, max(FILTER_WIDTHS), axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(STRIDE * len(windows), -1)
        shape = (STRIDE, len(windows), -1)
        return ngrams, patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask(n_filters: int) -> np.ndarray:
    filter_lengths = (
        np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS)) * EMBEDDING_DIM
    )
    return np.arange(max(FILTER_WIDTHS) * EMBEDDING_DIM)[:, None] < filter_lengths
