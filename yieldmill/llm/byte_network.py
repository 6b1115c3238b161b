"""A small convolutional classifier for fixed-length byte windows, implemented in NumPy.

The layers are a byte embedding, convolution filters of several widths, global max pooling over
the window, and a softmax layer that outputs class probabilities.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 0xFF
FILTER_WIDTHS = (2, 3, 5)

_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_LABEL_SMOOTHING = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Filters are columns of one matrix, with the narrower ones zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window.

        Short windows must be padded with ``PADDING``, a byte that never occurs in UTF-8.
        """
        batches = np.split(windows, range(_BATCH_SIZE, len(windows), _BATCH_SIZE))
        pooled = np.concatenate(
            [self._responses(_extract_patches(b)).max(axis=0) for b in batches]
        )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> "ByteNetwork":
        """Compute the gradients of the mean cross-entropy loss against the target probabilities."""
        patches = _extract_patches(windows)
        responses = self._responses(patches)
        features, probabilities = self._classify(responses.max(axis=0))
        d_logits = (probabilities - targets) / len(windows)
        d_pooled = d_logits @ self.output.T * (features > 0)

        # Max pooling passes the gradient only to the patch with each filter's maximum response.
        max_patches = patches[
            responses.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        inputs = self.embedding[max_patches].reshape(*d_pooled.shape, -1)
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(max_patches.size, -1)
        d_embedding = [
            np.bincount(max_patches.ravel(), column, 256) for column in d_inputs.T
        ]
        return ByteNetwork(
            np.column_stack(d_embedding),
            np.einsum("wfi,wf->if", inputs, d_pooled)
            * _filter_mask(len(self.filter_bias)),
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(
            *patches.shape[:2], len(self.filter_bias)
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network on windows labelled 0, 1, ... with Adam and class-balanced sampling.

    About half of each batch is randomly truncated so that the network also learns short texts.
    """
    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(labels)
    n_classes = len(class_sizes)
    one_hot = np.eye(n_classes, dtype=np.float32)
    targets = one_hot * (1 - _LABEL_SMOOTHING) + _LABEL_SMOOTHING / n_classes
    network = init_network(n_classes, filters_per_width * len(FILTER_WIDTHS), rng)
    weights = list(vars(network).values())
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    batches = rng.choice(
        len(labels), (steps, _BATCH_SIZE), p=1 / (n_classes * class_sizes[labels])
    )
    length = windows.shape[1]

    for step, indices in enumerate(batches, 1):
        truncated_lengths = length ** rng.uniform(0.4, 1, _BATCH_SIZE)
        input_lengths = np.where(
            rng.random(_BATCH_SIZE) < 0.5, length, truncated_lengths
        )
        batch = np.where(
            np.arange(length) < input_lengths[:, None], windows[indices], PADDING
        )
        gradients = vars(network.gradients(batch, targets[labels[indices]])).values()
        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weight, gradient, (mean, mean_sq) in zip(weights, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            weight -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
            )
    return network


def init_network(
    n_classes: int, n_filters: int, rng: np.random.Generator
) -> ByteNetwork:
    """Create a network with random weights and zero biases."""

    def sample_normal(n_rows: int, n_cols: int) -> np.ndarray:
        return rng.standard_normal((n_rows, n_cols), np.float32)

    fan_in = _MAX_FILTER_WIDTH * _EMBEDDING_SIZE
    return ByteNetwork(
        sample_normal(256, _EMBEDDING_SIZE) / 3,
        sample_normal(fan_in, n_filters) * _filter_mask(n_filters) / fan_in**0.5,
        np.zeros(n_filters, np.float32),
        sample_normal(n_filters, n_classes) / n_filters**0.5,
        np.zeros(n_classes, np.float32),
    )


def _filter_mask(n_filters: int) -> np.ndarray:
    position = np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)
    return position[:, None] < np.resize(FILTER_WIDTHS, n_filters)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Extract byte patches of the maximum filter width, indexed by (position, window, offset)."""
    padded = np.full(
        (windows.shape[1] + _MAX_FILTER_WIDTH - 1, len(windows)), PADDING, np.intp
    )
    padded[: windows.shape[1]] = windows.T
    return sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
