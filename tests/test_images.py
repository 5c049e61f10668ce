from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from skysift.functions import pixels


def assert_pixels(
    actual: list[float], expected: np.ndarray, tolerance: float = 1e-6
) -> None:
    assert_allclose(actual, expected.ravel(), rtol=tolerance, atol=tolerance)


@settings(deadline=None, database=None)
@given(st.integers(4, 40), st.integers(4, 40), st.integers(1, 4))
def test_resize_preserves_mean_intensity(h, w, size):
    image = np.random.default_rng(h * w).random((1, h, w, 3))
    assert_allclose(
        pixels.resize(image, size, size).mean(axis=(1, 2)), image.mean(axis=(1, 2))
    )


def test_smooth_resize_interpolates_between_pixel_centres():
    upsampled = pixels.resize(
        np.array([0.0, 1.0]).reshape(1, 1, 2, 1), 1, 4, smooth=True
    )
    assert_allclose(upsampled.ravel(), [0, 0.25, 0.75, 1])
