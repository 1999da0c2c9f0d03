"""The Adam optimiser (Kingma and Ba, 2015) for the small models that are fitted on bounded samples."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser that updates a list of parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step to every parameter array."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
