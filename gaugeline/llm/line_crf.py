"""A linear-chain conditional random field (CRF) that labels each line of a document as good or bad.

The score of a label sequence is the sum of the unary scores of its good lines, plus `coupling` for each pair of
adjacent lines with the same label. A unary score is linear in the features of the line and its two neighbours. Because
the labels are binary, each forward-backward message is a single log-odds value.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from gaugeline.llm.line_features import LineFeatures

# L2 penalties. Neighbour weights are penalised more, so a line's score depends mostly on its own features.
OWN_PENALTY, NEIGHBOUR_PENALTY = 1e-4, 1e-2
MAX_ITERATIONS, GRADIENT_TOLERANCE = 500, 1e-5
MIN_SCORE = 1e-9
# Offset of the line that sends the message, in the forward pass and the backward pass respectively.
NEIGHBOUR_OFFSETS = (-1, 1)

logger = logging.getLogger(__name__)


class ChainBatch:
    """Vectorised forward-backward over a batch of chains. Step n processes the nth line of every chain that has one."""

    def __init__(self, bounds: np.ndarray):
        sizes = np.diff(bounds)
        self.owners = np.repeat(np.arange(len(sizes)), sizes)
        longest_first = np.argsort(-sizes, kind="stable")
        self._origins = {
            -1: bounds[:-1][longest_first],
            1: bounds[1:][longest_first] - 1,
        }
        self._longer_than = len(sizes) - np.cumsum(np.bincount(sizes))

    def messages(self, unary_scores: np.ndarray, coupling: float) -> np.ndarray:
        """Return the forward and backward messages for each line, as log-odds that the line is good."""
        messages = np.zeros((2, len(unary_scores)))
        for message, offset in zip(messages, NEIGHBOUR_OFFSETS):
            for lines in self._steps(offset):
                belief = unary_scores[lines + offset] + message[lines + offset]
                message[lines] = np.logaddexp(belief + coupling, 0) - np.logaddexp(
                    belief, coupling
                )
        return messages

    def marginals(self, unary_scores: np.ndarray, coupling: float) -> np.ndarray:
        return _sigmoid(
            unary_scores + self.messages(unary_scores, coupling).sum(axis=0)
        )

    def gradients(
        self,
        unary_scores: np.ndarray,
        coupling: float,
        messages: np.ndarray,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Backpropagate the loss gradient from the marginal log-odds to the unary scores and the coupling."""
        grad_unary, grad_coupling = -grad_logits, 0.0
        for message, offset in zip(messages, NEIGHBOUR_OFFSETS):
            grad_belief = grad_logits.copy()
            for lines in self._steps(offset, order=-1):
                belief = unary_scores[lines + offset] + message[lines + offset]
                p_given_good = _sigmoid(belief + coupling)
                p_given_bad = _sigmoid(belief - coupling)
                grad_belief[lines + offset] += grad_belief[lines] * (
                    p_given_good - p_given_bad
                )
                grad_coupling += grad_belief[lines] @ (p_given_good + p_given_bad - 1)
            grad_unary = grad_unary + grad_belief
        return grad_unary, grad_coupling

    def shares(self, lengths: np.ndarray) -> np.ndarray:
        """Return each line's length as a fraction of its chain's total length."""
        return lengths / np.bincount(self.owners, lengths)[self.owners]

    def _steps(self, offset: int, order: int = 1) -> Iterator[np.ndarray]:
        """Yield the line indices for each step of a pass, from each chain's second line on. `order=-1` reverses it."""
        for depth in range(1, len(self._longer_than) - 1)[::order]:
            yield self._origins[offset][: self._longer_than[depth]] - offset * depth


@dataclass(frozen=True)
class LineCrf:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    def judge(self, lines: LineFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each line is good, and the length-weighted mean probability for each text."""
        chains = ChainBatch(lines.bounds)
        marginals = chains.marginals(self._evidence(lines), self.coupling)
        return marginals, np.minimum(
            np.bincount(chains.owners, chains.shares(lines.lengths) * marginals), 1
        )

    def _evidence(self, lines: LineFeatures) -> np.ndarray:
        """Compute the unary scores, equivalent to multiplying the `_build_design_matrix` result by the weights.

        The weights are applied first, so each line needs only three values instead of a full design matrix row.
        """
        projected = ((lines.features - self.centre) / self.scale) @ self.weights[
            :-1
        ].reshape(3, -1).T
        prev_rows, next_rows = _neighbour_rows(projected, lines.bounds)
        return projected[:, 0] + prev_rows[:, 1] + next_rows[:, 2] + self.weights[-1]

    @classmethod
    def fit(
        cls, lines: LineFeatures, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "LineCrf":
        """Fit on chain-level labels by minimising the log loss of each chain's mean score. Line labels are latent."""
        num_lines = max(len(lines.features), 1)
        centre = lines.features.sum(axis=0, dtype=float) / num_lines
        scale = (
            np.sqrt(np.square(lines.features - centre).sum(axis=0) / num_lines) + 0.05
        )
        design_matrix = _build_design_matrix(lines, centre, scale)
        chains = ChainBatch(lines.bounds)
        line_weights, sample_weights = chains.shares(
            lines.lengths
        ), sample_weights / max(sample_weights.sum(), 1)
        penalties = np.repeat(
            [OWN_PENALTY, NEIGHBOUR_PENALTY, OWN_PENALTY],
            [len(centre), 2 * len(centre), 2],
        )

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            unary_scores = design_matrix @ params[:-1]
            coupling = params[-1]
            messages = chains.messages(unary_scores, coupling)
            marginals = _sigmoid(unary_scores + messages.sum(axis=0))
            means = np.bincount(chains.owners, line_weights * marginals)
            likelihoods = np.where(labels, means, 1 - means) + MIN_SCORE
            grad_means = np.where(labels, -sample_weights, sample_weights) / likelihoods
            grad_logits = (
                grad_means[chains.owners] * line_weights * marginals * (1 - marginals)
            )
            grad_unary, grad_coupling = chains.gradients(
                unary_scores, coupling, messages, grad_logits
            )
            loss = penalties @ params**2 / 2 - sample_weights @ np.log(likelihoods)
            return (
                loss,
                np.append(grad_unary @ design_matrix, grad_coupling)
                + penalties * params,
            )

        params = _minimise_bfgs(loss_and_grad, np.zeros(len(penalties)))
        return cls(centre, scale, params[:-1], params[-1])


def _build_design_matrix(
    lines: LineFeatures, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Build a row per line with its standardised features, those of its two neighbours, and an intercept term."""
    standardised = (lines.features - centre) / scale
    return np.column_stack(
        [
            standardised,
            *_neighbour_rows(standardised, lines.bounds),
            np.ones(len(standardised)),
        ]
    )


def _neighbour_rows(
    rows: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next row for each line, zero-filled at text boundaries."""
    prev_rows = np.roll(rows, 1, axis=0)
    next_rows = np.roll(rows, -1, axis=0)
    prev_rows[bounds[:-1]] = next_rows[bounds[1:] - 1] = 0
    return prev_rows, next_rows


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_bfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a loss using BFGS with a backtracking line search, starting from `params`."""
    identity = inv_hessian = np.eye(len(params))
    loss, grad = loss_and_grad(params)
    for _ in range(MAX_ITERATIONS):
        if np.abs(grad).max() < GRADIENT_TOLERANCE:
            return params
        step = -inv_hessian @ grad
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        grad_delta = trial[1] - grad
        if (curvature := step @ grad_delta) > 0:
            projection = identity - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (loss, grad) = params + step, trial
    logger.warning(
        "The line model had not converged after %d iterations", MAX_ITERATIONS
    )
    return params
