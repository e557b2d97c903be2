"""A small convolutional network that classifies fixed-length windows of bytes (Kim, 2014)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)

# Used to right-pad short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_WINDOWS = 32


class ByteNetwork(NamedTuple):
    """A CNN with byte embeddings, filters of several widths, global max pooling and a softmax.

    Filters are zero-padded to the maximum width, so one matrix multiplication applies them all.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of ``windows``."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._convolve(windows[batch]).max(axis=0)
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.weights + self.bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradients of the mean cross-entropy loss.

        Because of max pooling, only each filter's argmax position contributes.
        """
        feature_maps = self._convolve(windows)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = _softmax(hidden @ self.weights + self.bias)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights.T * (hidden > 0)

        argmax_positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(
            _MAX_FILTER_WIDTH
        )
        argmax_bytes = windows[np.arange(len(windows))[:, None, None], argmax_positions]
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding,
            argmax_bytes,
            np.einsum("nf,wef->nfwe", grad_pooled, self.filters),
        )
        grad_filters = np.einsum(
            "nf,nfwe->wef", grad_pooled, self.embedding[argmax_bytes]
        )
        return ByteNetwork(
            grad_embedding,
            grad_filters * _filter_mask(),
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the feature maps, with shape (position, window, filter)."""
        patches = self.embedding.take(
            sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0), axis=0
        )
        kernel = self.filters.reshape(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE, -1)
        return (patches.reshape(-1, len(kernel)) @ kernel).reshape(
            *patches.shape[:2], -1
        )


def train_network(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam (Kingma and Ba, 2015) and linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    n_filters = len(FILTER_WIDTHS) * _FILTERS_PER_WIDTH
    initial_params = (
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.2, (_MAX_FILTER_WIDTH, _EMBEDDING_SIZE, n_filters))
        * _filter_mask(),
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_WINDOWS)
        gradients = network.gradients(windows[batch], labels[batch])
        step_size = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def pad_windows(chunks: list[bytes]) -> np.ndarray:
    """Return one padded row, with A-Z lower-cased, per chunk of at most ``WINDOW_BYTES`` bytes."""
    padded = b"".join(
        chunk.ljust(WINDOW_BYTES, bytes([PADDING_BYTE])) for chunk in chunks
    )
    return np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES)


def split_into_windows(data: bytes) -> list[bytes]:
    """Split ``data`` into windows with just enough overlap to apply filters at every position."""
    stride = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
    starts = range(0, max(len(data) - _MAX_FILTER_WIDTH + 1, 1), stride)
    return [data[start : start + WINDOW_BYTES] for start in starts]


def _filter_mask() -> np.ndarray:
    return np.arange(_MAX_FILTER_WIDTH)[:, None, None] < np.repeat(
        FILTER_WIDTHS, _FILTERS_PER_WIDTH
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
