"""Exponential smoothing over batches of sorted rows within a Spark task."""

import numpy as np

from wickline.operators.matrices import register_pickle_by_value


class ExponentialSmoother:
    """Updates the level s to s + weight * (x - s) for each value x, preserving the level across batches."""

    def __init__(self, weight: float):
        self._weight, self._level = weight, 0.0

    def __call__(self, values: np.ndarray, reset_mask: np.ndarray) -> np.ndarray:
        """Return the smoothed level after each value. Where `reset_mask` is true, the level resets to that value.

        The offset (level - value) follows a linear recurrence, so it can be computed with a prefix scan: each pass
        over the batch doubles the number of steps accumulated at each position.
        """
        decay = np.where(reset_mask, 0.0, 1 - self._weight)
        offsets = -decay * np.diff(values, prepend=self._level)
        stride = 1
        while stride < len(values):
            offsets[stride:] += decay[stride:] * offsets[:-stride]
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
        levels = values + offsets
        self._level = levels[-1]
        return levels


register_pickle_by_value(__name__)
