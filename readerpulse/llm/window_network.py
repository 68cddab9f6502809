"""A small neural network that predicts the class of a masked word from its left and right context."""

from math import prod
from typing import NamedTuple

import numpy as np

from readerpulse.llm.tokens import Ragged


class WindowNetwork(NamedTuple):
    """Network architecture: an embedding per context token, one ReLU hidden layer, and a softmax output.

    All weights are stored in one flat array. Token ID ``inputs - 1`` pads positions beyond the ends of the text.
    """

    inputs: int
    classes: int
    radius: int = 2
    embedding: int = 12
    hidden: int = 32

    def initial_weights(self, class_priors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial weights that predict the corpus class priors regardless of context."""
        weights = np.zeros(sum(map(prod, self._shapes())), np.float32)
        embeddings, w_hidden, _, _, b_output = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        w_hidden[:] = rng.normal(0, w_hidden.shape[1] ** -0.5, w_hidden.shape)
        b_output[:, 0] = np.log(class_priors)
        return weights

    def windows(self, tokens: Ragged) -> np.ndarray:
        """Return the context window around each token, excluding the token itself."""
        positions = np.arange(len(tokens.values)) + self.radius * (tokens.owners() + 1)
        padded = np.full(
            len(tokens.values) + self.radius * len(tokens.offsets), self.inputs - 1
        )
        padded[positions] = tokens.values
        return np.stack(
            [
                padded[positions + offset]
                for offset in range(-self.radius, self.radius + 1)
                if offset
            ],
            axis=1,
        )

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        logits = self._forward(weights, windows)[-1]
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        embeddings, w_hidden, _, w_output, _ = self._layers(weights)
        context, hidden, logits = self._forward(weights, windows)
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= 1 / (len(targets) * grad_logits.sum(axis=0))
        grad_logits[targets, np.arange(len(targets))] -= 1 / len(targets)
        grad_hidden = (w_output.T @ grad_logits) * (hidden > 0)
        grad_context = (
            w_hidden.reshape(self.hidden, -1, self.embedding).T.reshape(-1, self.hidden)
            @ grad_hidden
        )
        context_ids = windows.T.ravel()
        grad_embeddings = [
            np.bincount(context_ids, row, len(embeddings))
            for row in grad_context.reshape(self.embedding, -1)
        ]
        grads = (
            np.stack(grad_embeddings, axis=1),
            grad_hidden @ context,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=weights.dtype)

    def _forward(
        self, weights: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Hidden activations and logits have one column per window to vectorise the softmax."""
        embeddings, w_hidden, b_hidden, w_output, b_output = self._layers(weights)
        context = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = w_hidden @ context.T
        hidden += b_hidden
        logits = w_output @ np.maximum(hidden, 0, out=hidden)
        logits += b_output
        logits -= logits.max(axis=0)
        return context, hidden, logits

    def _shapes(self) -> list[tuple[int, int]]:
        hidden_shape = (self.hidden, 2 * self.radius * self.embedding)
        return [
            (self.inputs, self.embedding),
            hidden_shape,
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers = []
        for shape in self._shapes():
            layers.append(weights[: prod(shape)].reshape(shape))
            weights = weights[prod(shape) :]
        return layers
