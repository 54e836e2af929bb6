"""A small byte-level CNN: embeddings, convolution filters of several widths, max pooling and softmax."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128

# Pads windows that extend past the end of their text. This byte never occurs in UTF-8.
_PADDING = 255
_EMBEDDING_SIZE = 8
_WINDOWS_PER_STEP = 48
_LEARNING_RATE = 0.03


class ByteNetwork(NamedTuple):
    """Model weights. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    votes: np.ndarray
    priors: np.ndarray

    @property
    def widest(self) -> int:
        return len(self.filters) // _EMBEDDING_SIZE

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.thresholds)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            pooled[batch] = _convolve(self, windows[batch])[1].max(axis=0)
        return _classify(self, pooled)[1]


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a window of ``WINDOW_BYTES`` at each start offset, padding positions at or past its end offset."""
    indices = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.uint8(_PADDING)
    )


def train(
    data: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on random windows of labelled texts. Labels are zero-based class indices."""
    rng = np.random.default_rng(seed)
    fan_in = np.repeat(widths, filters_per_width) * _EMBEDDING_SIZE
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_weights = [
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 1, filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(0, 0.1, (len(fan_in), labels.max() + 1)),
        np.zeros(labels.max() + 1),
    ]
    network = ByteNetwork(*[weights.astype(np.float32) for weights in initial_weights])
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        rows = rng.integers(len(labels), size=_WINDOWS_PER_STEP)
        gradients = _gradients(
            network, _sample_windows(data, bounds, rows, rng), labels[rows]
        )
        gradients.filters[~filter_mask] = 0
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sample_windows(
    data: np.ndarray, bounds: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window per row. About half are truncated so that the network also learns to classify short texts."""
    lengths = np.minimum(
        np.exp2(rng.uniform(3, 11, len(rows))).astype(np.int64), WINDOW_BYTES
    )
    starts = rng.integers(
        bounds[rows], np.maximum(bounds[rows + 1] - lengths, bounds[rows]) + 1
    )
    return extract_windows(data, starts, np.minimum(starts + lengths, bounds[rows + 1]))


def _convolve(
    network: ByteNetwork, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input byte patches and the feature maps, both indexed by position and window."""
    patches = sliding_window_view(windows.T, network.widest, axis=0)
    feature_maps = (
        network.embeddings.take(patches, axis=0).reshape(-1, len(network.filters))
        @ network.filters
    )
    return patches, feature_maps.reshape(len(patches), len(windows), -1)


def _classify(
    network: ByteNetwork, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled - network.thresholds, 0)
    logits = features @ network.votes + network.priors
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax patch."""
    patches, feature_maps = _convolve(network, windows)
    features, grad_logits = _classify(network, feature_maps.max(axis=0))
    grad_logits[np.arange(len(windows)), labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = (grad_logits @ network.votes.T) * (features > 0)

    max_patches = patches[feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]]
    grad_filters = np.einsum(
        "wf,wfi->if",
        grad_pooled,
        network.embeddings[max_patches].reshape(*grad_pooled.shape, -1),
    )
    grad_embeddings = np.zeros_like(network.embeddings)
    np.add.at(
        grad_embeddings,
        max_patches.ravel(),
        (grad_pooled[:, :, None] * network.filters.T).reshape(-1, _EMBEDDING_SIZE),
    )
    return ByteNetwork(
        grad_embeddings,
        grad_filters,
        -grad_pooled.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    )
