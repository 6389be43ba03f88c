"""Sparse multinomial logistic regression with online training and probability calibration.

Training uses FTRL-Proximal (McMahan et al., Ad click prediction: a view from the trenches, 2013).
Calibration uses temperature scaling (Guo et al., On calibration of modern neural networks, 2017).
"""

from dataclasses import dataclass

import numpy as np

_TEMPERATURE_RANGE = (0.01, 100.0)
_BISECTION_STEPS = 40


@dataclass(frozen=True)
class FtrlSettings:
    """Each weight's learning rate is ``rate / (smoothing + norm of its gradients)``. ``l1`` and ``l2`` set regularization."""

    rate: float = 0.05
    smoothing: float = 0.002
    l1: float = 0.005
    l2: float = 0.01


class Ftrl:
    """Follow-the-regularized-leader with an elastic net penalty. Updates touch only the features present in an example."""

    def __init__(self, n_features: int, n_classes: int, settings: FtrlSettings):
        self._settings = settings
        self._pull = np.zeros((n_features, n_classes), np.float32)
        self._norm = np.zeros((n_features, n_classes), np.float32)

    def weights(self, feature_indices: np.ndarray) -> np.ndarray:
        """Return the features' per-class weights. A weight is exactly zero if its FTRL accumulator has ``|z| <= l1``."""
        return self._leader(
            self._pull.take(feature_indices, axis=0),
            self._norm.take(feature_indices, axis=0),
        )

    def active_features(self) -> np.ndarray:
        """Return the indices of the features with at least one nonzero weight."""
        return np.flatnonzero((np.abs(self._pull) > self._settings.l1).any(axis=1))

    def learn(
        self, feature_indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the model with one example. ``feature_indices`` must be unique."""
        z = self._pull.take(feature_indices, axis=0)
        grad_norm = self._norm.take(feature_indices, axis=0)
        weights = self._leader(z, grad_norm)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
        self._pull[feature_indices] = (
            z + gradient - (new_grad_norm - grad_norm) / self._settings.rate * weights
        )
        self._norm[feature_indices] = new_grad_norm

    def _leader(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        settings = self._settings
        denominator = (settings.smoothing + grad_norm) / settings.rate + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Adds one pseudo-example misclassified by a logit margin of 1, to avoid overconfidence on an error-free sample.
    """
    if not len(labels):
        return 1.0
    targets = np.eye(logits.shape[1])[labels]
    low, high = _TEMPERATURE_RANGE
    for _ in range(_BISECTION_STEPS):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() + 1 > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
