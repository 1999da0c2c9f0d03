"""A character-level CNN in NumPy that classifies a candidate string in context.

Characters are embedded, convolved, and max- and mean-pooled over three regions: the left context, the candidate,
and the right context. A hidden layer maps the pooled features to one margin. The examples of a batch are concatenated
into a single array and pooled in chunks, so candidates of any length are scored in bounded memory without truncation.
"""

import string
from collections.abc import Sequence

import numpy as np

from trendlens.llm.adam import Adam
from trendlens.llm.calibration import sigmoid

Example = tuple[str, str, str]

_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_REGIONS = 3
_NON_ASCII = 128
# Appended to every region so that no region is empty and no window crosses into the next example.
_PADDING = "\0" * (_WIDTH - 1)
_CHARS_PER_BATCH = 1 << 14


class CharCnn:
    """Character-level CNN classifier. Each example is a (left context, candidate, right context) tuple."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return self._random.normal(
                0, (2 / fan_in) ** 0.5, (fan_in, fan_out)
            ).astype(np.float32)

        embedding = init_weights(_NON_ASCII + 1, _EMBEDDING)
        for dimension, char_class in enumerate(
            [string.digits, string.ascii_lowercase, string.ascii_uppercase]
        ):
            embedding[list(char_class.encode()), dimension] += 1
        layer_shapes = [
            (_WIDTH * _EMBEDDING, _FILTERS),
            (2 * _REGIONS * _FILTERS, _HIDDEN),
            (_HIDDEN, 1),
        ]
        self.parameters = [embedding]
        for fan_in, fan_out in layer_shapes:
            self.parameters += [
                init_weights(fan_in, fan_out),
                np.zeros(fan_out, np.float32),
            ]

    def margins(self, examples: Sequence[Example]) -> np.ndarray:
        """Return one margin per example; a margin above 0 predicts the positive class."""
        if not examples:
            return np.empty(0)
        windows, lengths = _encode_examples(examples)
        region_ids = np.repeat(np.arange(len(lengths)), lengths)
        maxima, sums = np.zeros((2, len(lengths), _FILTERS))
        for start in range(0, len(windows), _CHARS_PER_BATCH):
            chunk = slice(start, start + _CHARS_PER_BATCH)
            _, activations = self._convolved(windows[chunk])
            chunk_regions, offsets = np.unique(region_ids[chunk], return_index=True)
            maxima[chunk_regions] = np.maximum(
                maxima[chunk_regions], np.maximum.reduceat(activations, offsets)
            )
            sums[chunk_regions] += np.add.reduceat(activations, offsets)
        return self._judged(maxima, sums / lengths[:, None])[-1]

    def fit(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        steps: int = 600,
        batch_size: int = 48,
    ) -> None:
        """Minimise the cross-entropy loss on random mini-batches."""
        optimiser = Adam(self.parameters, rate=0.005)
        for _ in range(steps if len(examples) else 0):
            batch = self._random.integers(len(examples), size=batch_size)
            optimiser.step(self.gradients([examples[i] for i in batch], labels[batch]))

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy for each parameter array."""
        embedding, filters, _, hidden_weights, _, output_weights, _ = self.parameters
        windows, lengths = _encode_examples(examples)
        inputs, activations = self._convolved(windows)
        starts = lengths.cumsum() - lengths
        sizes = lengths[:, None].astype(activations.dtype)
        maxima = np.maximum.reduceat(activations, starts)
        pooled, hidden, margins = self._judged(
            maxima, np.add.reduceat(activations, starts) / sizes
        )

        d_margins = ((sigmoid(margins) - labels) / len(examples)).astype(margins.dtype)[
            :, None
        ]
        d_hidden = d_margins @ output_weights.T * (hidden > 0)
        d_maxima, d_means = np.hsplit(
            (d_hidden @ hidden_weights.T).reshape(len(lengths), -1), 2
        )

        def expand_to_chars(region_values: np.ndarray) -> np.ndarray:
            return np.repeat(region_values, lengths, axis=0)

        is_max = (activations == expand_to_chars(maxima)).astype(margins.dtype)
        ties = np.add.reduceat(is_max, starts)
        d_activations = (
            is_max * expand_to_chars(d_maxima / ties) + expand_to_chars(d_means / sizes)
        ) * (activations > 0)
        d_inputs = (d_activations @ filters.T).reshape(-1, _EMBEDDING)
        d_embedding = np.column_stack(
            [np.bincount(windows.ravel(), d, len(embedding)) for d in d_inputs.T]
        )
        layers = [(inputs, d_activations), (pooled, d_hidden), (hidden, d_margins)]
        return [
            d_embedding,
            *(
                grad
                for layer_input, d in layers
                for grad in (layer_input.T @ d, d.sum(axis=0))
            ),
        ]

    def _convolved(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the ReLU activations of the convolutional layer."""
        embedding, filters, bias = self.parameters[:3]
        inputs = embedding.take(windows, axis=0).reshape(len(windows), -1)
        return inputs, np.maximum(inputs @ filters + bias, 0)

    def _judged(
        self, maxima: np.ndarray, means: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the dense layers and return each example's pooled features, hidden activations and margin."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters[3:]
        pooled = np.hstack([maxima, means]).reshape(-1, len(hidden_weights))
        hidden = np.maximum(pooled @ hidden_weights + hidden_bias, 0)
        return pooled, hidden, (hidden @ output_weights + output_bias)[:, 0]


def _encode_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the window of code points that ends at each character, and the length of each region."""
    regions = [region + _PADDING for example in examples for region in example]
    code_points = np.frombuffer(
        "".join([_PADDING, *regions]).encode("utf-32-le"), np.uint32
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.minimum(code_points, _NON_ASCII), _WIDTH
    )
    return windows, np.array([len(region) for region in regions])
