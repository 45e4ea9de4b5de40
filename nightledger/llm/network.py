"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

STEPS = 1500
BATCH = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05
INPUT_NOISE = 0.3
FOLDS = 3
TEMPERATURES = np.geomspace(0.25, 16, 97)


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return one logit per row. Uses einsum instead of matmul so that rounding does not depend on the batch."""
        w1, b1, w2, b2 = self.weights
        hidden = np.einsum("ij,jk->ik", (features - self.centre) / self.scale, w1) + b1
        return (hidden.clip(0) * w2).sum(axis=1) + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32
) -> MLPClassifier:
    """Train on all examples and calibrate the temperature on out-of-fold logits.

    If either class is missing, return a constant model that predicts the smoothed positive rate, which is 0.5 for
    an empty training set.
    """
    n_pos = int(labels.sum())
    n_neg = int((1 - labels).sum())
    n_features = features.shape[1]
    if not n_pos or not n_neg:
        prior = np.log([(n_pos + 1) / (n_neg + 1)])
        return MLPClassifier(
            np.zeros(n_features),
            np.ones(n_features),
            (np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), prior),
        )

    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    oof_logits = np.zeros(len(labels))
    for holdout in (fold_ids == fold for fold in range(FOLDS)):
        oof_logits[holdout] = _train(
            features[~holdout], labels[~holdout], hidden_size
        ).logits(features[holdout])

    # Platt's smoothed targets avoid 0 and 1, which keeps the temperature finite when the classes are separable.
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    losses = [
        (np.logaddexp(0, oof_logits / t) - targets * oof_logits / t).mean()
        for t in TEMPERATURES
    ]
    return replace(
        _train(features, labels, hidden_size),
        temperature=float(TEMPERATURES[np.argmin(losses)]),
    )


def _train(features: np.ndarray, labels: np.ndarray, hidden_size: int) -> MLPClassifier:
    """Minimise cross-entropy using Adam with weight decay and a linearly decaying learning rate."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 1e-3
    inputs = (features - centre) / scale
    w1 = rng.normal(0, n_features**-0.5, (n_features, hidden_size))
    w2 = rng.normal(0, hidden_size**-0.5, hidden_size)
    weights = (w1, np.zeros(hidden_size), w2, np.zeros(1))
    means, variances = ([np.zeros_like(weight) for weight in weights] for _ in range(2))

    for step, batch in enumerate(
        rng.integers(len(labels), size=(STEPS, BATCH)), start=1
    ):
        noisy_inputs = inputs[batch] + rng.normal(0, INPUT_NOISE, (BATCH, n_features))
        activations = (noisy_inputs @ w1 + weights[1]).clip(0)
        error = (_sigmoid(activations @ w2 + weights[3]) - labels[batch]) / BATCH
        hidden_grad = np.outer(error, w2) * (activations > 0)
        gradients = (
            noisy_inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            activations.T @ error,
            error.sum(keepdims=True),
        )
        learning_rate = LEARNING_RATE * (1 - step / STEPS)
        for weight, gradient, mean, variance in zip(
            weights, gradients, means, variances, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            variance += 0.001 * (gradient**2 - variance)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
            )
            weight -= learning_rate * (direction + WEIGHT_DECAY * weight)
    return MLPClassifier(centre, scale, weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
