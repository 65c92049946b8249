"""The arithmetic of a log-bilinear model over a few hundred classes, as it runs inside a task."""

from typing import NamedTuple

import numpy as np

from tillroll.llm.training import sigmoid
from tillroll.llm.words import positions_in_runs

_BATCH_SIZE = 512
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.1
# Logits are held within this, so that their exponentials cannot overflow.
_LOGIT_LIMIT = 50


class LogBilinear(NamedTuple):
    """A class's logit is the log of its ``prior`` plus the product of its output vector and the prediction.

    ``parameters`` are the input vectors, the context matrix and the output vectors; ``squares`` are
    AdaGrad's sums for them. Sequences lie end to end, and class 0 stands before each.
    """

    prior: np.ndarray
    parameters: list[np.ndarray]
    squares: list[np.ndarray]

    @classmethod
    def untrained(cls, prior: np.ndarray, context: int, width: int) -> "LogBilinear":
        """A network that predicts the prior everywhere."""
        random = np.random.default_rng(0)
        inputs = random.normal(0, 0.1, (len(prior), width))
        mixer = np.tile(np.eye(width), (context, 1)) / context**0.5
        parameters = [
            part.astype(np.float32) for part in (inputs, mixer, np.zeros_like(inputs))
        ]
        return cls(prior, parameters, [np.ones_like(part) for part in parameters])

    def flattened(self) -> np.ndarray:
        return np.concatenate(
            [*self.parameters, *self.squares], axis=None, dtype=np.float64
        )

    def with_values(self, values: np.ndarray) -> "LogBilinear":
        rows = np.cumsum([len(part) for part in self.parameters] * 2)
        parts = np.split(values.astype(np.float32).reshape(rows[-1], -1), rows[:-1])
        return LogBilinear(self.prior, parts[:3], parts[3:])

    def copy(self) -> "LogBilinear":
        return self.with_values(self.flattened())

    def learn(self, classes: np.ndarray, lengths: np.ndarray) -> None:
        """One pass over all positions in random order. A batch shares its noise samples."""
        random = np.random.default_rng(len(classes))
        order = random.permutation(len(classes))
        contexts = self._contexts(classes, lengths)[order]
        targets = classes[order]
        starts = range(0, len(classes), _BATCH_SIZE)
        draws = random.choice(
            len(self.prior), (len(starts), _NOISE_SAMPLES), p=self.prior
        )
        for start, noise in zip(starts, draws):
            slopes = self.gradients(
                contexts[start : start + _BATCH_SIZE],
                targets[start : start + _BATCH_SIZE],
                noise,
            )
            for values, squares, slope in zip(self.parameters, self.squares, slopes):
                squares += slope**2
                values -= _LEARNING_RATE * slope / np.sqrt(squares)

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> list[np.ndarray]:
        """Gradients of the logistic loss for telling each true class from ``noise`` drawn from the prior."""
        inputs, mixer, outputs = self.parameters
        seen = inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = seen @ mixer
        true = outputs.take(targets, axis=0)
        false = outputs[noise]
        # The prior in the logit cancels against the probability of the noise.
        log_odds = np.float32(np.log(len(noise)))
        missed = (sigmoid(np.einsum("ij,ij->i", predicted, true) - log_odds) - 1)[
            :, None
        ]
        fooled = sigmoid(predicted @ false.T - log_odds)
        toward = missed * true + fooled @ false
        by_output = _scatter_add_rows(targets, missed * predicted, outputs)
        by_output += _scatter_add_rows(noise, fooled.T @ predicted, outputs)
        return [
            _scatter_add_rows(contexts, toward @ mixer.T, inputs),
            seen.T @ toward,
            by_output,
        ]

    def log_probabilities(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log of each position's probability, normalised over all classes."""
        inputs, mixer, outputs = self.parameters
        contexts = self._contexts(classes, lengths)
        prior = self.prior.astype(np.float32)
        lift = np.empty(len(classes))
        buffer = np.empty((_BATCH_SIZE, len(prior)), np.float32)
        for start in range(0, len(classes), _BATCH_SIZE):
            part = slice(start, start + _BATCH_SIZE)
            rows = len(classes[part])
            predicted = inputs.take(contexts[part], axis=0).reshape(rows, -1) @ mixer
            odds = np.matmul(predicted, outputs.T, out=buffer[:rows])
            np.exp(odds.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=odds), out=odds)
            lift[part] = odds[np.arange(rows), classes[part]] / (odds @ prior).astype(
                np.float64
            )
        return np.log(lift * self.prior[classes])

    def _contexts(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        rows, width = self.parameters[1].shape
        position = positions_in_runs(lengths)
        before = [
            np.roll(classes, back) * (position >= back)
            for back in range(1, rows // width + 1)
        ]
        return np.stack(before, axis=1, dtype=np.int32)


def _scatter_add_rows(
    rows: np.ndarray, values: np.ndarray, like: np.ndarray
) -> np.ndarray:
    """A matrix shaped ``like`` another, with each row of ``values`` added to the row named for it."""
    width = like.shape[1]
    cells = (rows[..., None] * width + np.arange(width)).ravel()
    sums = np.zeros(like.size, like.dtype)
    np.add.at(sums, cells, values.ravel())
    return sums.reshape(like.shape)
