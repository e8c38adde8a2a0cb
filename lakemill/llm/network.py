"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Adam hyperparameters (learning rate, beta1, beta2) and weight decay.
_LEARNING_RATE = 0.003
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_WEIGHT_DECAY = 0.0003

_STEPS, _BATCH_ROWS = 1500, 128

# Every nth row is held out from weight training and used to fit the temperature.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """A binary classifier with input standardization, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute each row's logit separately, since rounding in a single matrix product depends on row position."""
        return self._layers(features[:, None])[-1].ravel()

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each trainable parameter."""
        inputs, hidden, logits = self._layers(features)
        error = (_sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
        return {
            "hidden_weights": inputs.T @ hidden_error,
            "hidden_bias": hidden_error.sum(axis=0),
            "output_weights": hidden.T @ error,
            "output_bias": error.sum(keepdims=True),
        }

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> Network:
    """Train the weights on 80% of the rows and fit the temperature on the remaining 20%.

    If either class is missing, the network predicts the Laplace-smoothed prior for every input (0.5 with no rows).
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    hidden_params = rng.normal(
        0, num_features**-0.5, (num_features, hidden_units)
    ), np.zeros(hidden_units)
    network = Network(
        np.zeros(num_features),
        np.ones(num_features),
        *hidden_params,
        np.zeros(hidden_units),
        prior_logit,
    )
    if len(np.unique(labels)) < 2:
        return network

    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 1e-3
    network = replace(network, centre=centre, scale=scale)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~is_holdout)
    moments = {}
    for step in range(1, _STEPS + 1):
        batch_indices = rng.choice(train_indices, _BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for name, gradient in network.gradients(
            features[batch_indices], labels[batch_indices]
        ).items():
            weights = getattr(network, name)
            gradient += _WEIGHT_DECAY * weights
            first_moment, second_moment = moments.get(name, (0, 0))
            first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
            second_moment = (
                _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
            )
            moments[name] = first_moment, second_moment
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 for empty input.

    Labels are Laplace-smoothed to avoid overconfidence when every row happens to be classified correctly.
    """
    if not len(labels):
        return 1.0
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )

    def cross_entropy(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 20, 20, 401), key=cross_entropy))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
