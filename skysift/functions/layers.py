"""The arithmetic of the five kinds of network layer, on one batch inside a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class Layer(NamedTuple):
    """A layer whose ``weights`` are a matrix of inputs by outputs, or a vector for ``norm``."""

    kind: str
    weights: np.ndarray
    bias: np.ndarray


def apply_layer(layer: Layer, values: np.ndarray) -> np.ndarray:
    """One layer's output for rows of values, or for images shaped (image, row, column, channel)."""
    if layer.kind == "norm":
        return values * layer.weights + layer.bias
    if layer.kind == "pool":
        rows = np.maximum(values[:, :-1:2], values[:, 1::2])
        return np.maximum(rows[:, :, :-1:2], rows[:, :, 1::2])
    if layer.kind == "conv":
        sums = _convolve(values, layer.weights)
    else:
        sums = values.reshape(len(values), len(layer.weights)) @ layer.weights
    sums += layer.bias
    if layer.kind != "softmax":
        return np.maximum(sums, 0, out=sums)
    powers = np.exp(sums - sums.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _convolve(images: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A zero-padded 3 by 3 convolution, as one matrix product with nine shifted copies.

    In memory the result lies channel by channel, which keeps NumPy's inner loops long.
    """
    n_images, height, width, n_channels = images.shape
    padded = np.zeros((n_images, n_channels, height + 2, width + 2))
    padded[:, :, 1:-1, 1:-1] = images.transpose(0, 3, 1, 2)
    shifted = sliding_window_view(padded, (height, width), axis=(2, 3)).transpose(
        0, 2, 3, 1, 4, 5
    )
    sums = weights.T @ shifted.reshape(n_images, len(weights), height * width)
    return sums.reshape(n_images, -1, height, width).transpose(0, 2, 3, 1)


def trace(layers: Sequence[Layer], values: np.ndarray) -> list[np.ndarray]:
    """The input followed by the output of each layer in turn."""
    outputs = [values]
    for layer in layers:
        outputs.append(apply_layer(layer, outputs[-1]))
    return outputs


def pull_back(
    layers: Sequence[Layer], outputs: Sequence[np.ndarray], slope: np.ndarray
) -> np.ndarray:
    """Carry a derivative from the end of a :func:`trace` without convolutions to its start.

    Pooling hands each value to one input of its channel. Only channel totals are needed here,
    so the derivative is left at the pooled size.
    """
    for layer, before, after in reversed(list(zip(layers, outputs, outputs[1:]))):
        if layer.kind == "norm":
            slope = slope * layer.weights
        elif layer.kind != "pool":
            if layer.kind == "softmax":
                slope = after * (slope - (slope * after).sum(axis=1, keepdims=True))
            else:
                slope = slope * (after > 0)
            slope = (slope @ layer.weights.T).reshape(before.shape)
    return slope
