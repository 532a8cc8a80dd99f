"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences."""

import warnings
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillstar.llm.arrays import lengths_to_bounds, lengths_to_segment_ids, concat_ranges

# Context window: a token's label depends on the features of the tokens at these relative offsets.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_OUTSIDE = ("outside",)


class SequenceBatch:
    """A batch of token sequences, packed so that each time step is a single vectorized operation.

    Token ``i`` has the features ``descriptions[token_types[i]]``. The packed layout is time-major: all first tokens,
    longest sequence first, then all second tokens, and so on. ``order`` maps packed positions to token indices.
    """

    def __init__(
        self,
        descriptions: Sequence[Sequence[str]],
        token_types: np.ndarray,
        bounds: np.ndarray,
    ):
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        self.order = bounds[longest_first][
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + lengths_to_segment_ids(batch_sizes)
        self._step_bounds = lengths_to_bounds(batch_sizes).tolist()

        self.descriptions = [*descriptions, _OUTSIDE]
        padding = max(map(abs, _CONTEXT_OFFSETS))
        positions = np.arange(len(token_types)) + padding * (
            lengths_to_segment_ids(lengths) + 1
        )
        padded = np.full(
            len(token_types) + padding * (len(lengths) + 1), len(descriptions)
        )
        padded[positions] = token_types
        positions = positions[self.order]
        self.neighbours = [padded[positions + offset] for offset in _CONTEXT_OFFSETS]

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield two packed slices per time step: the tokens that have a successor, and those successors."""
        time_steps = range(len(self._step_bounds) - 2)
        for step in reversed(time_steps) if backwards else time_steps:
            start, middle, end = self._step_bounds[step : step + 3]
            yield slice(start, start + end - middle), slice(middle, end)


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with emission weights per (offset, feature, label) and transition weights per label pair."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: SequenceBatch) -> np.ndarray:
        """Return each token's label on the most probable path, using the Viterbi algorithm."""
        path_scores = np.ascontiguousarray(self.scores(sequences).T)
        transitions = self.transitions[:, :, None]
        for prev, curr in sequences.steps():
            path_scores[:, curr] += (path_scores[:, None, prev] + transitions).max(
                axis=0
            )
        best_path = path_scores.argmax(axis=0)
        for prev, curr in sequences.steps(backwards=True):
            best_path[prev] = (
                path_scores[:, prev] + self.transitions.take(best_path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(best_path)
        labels[sequences.order] = best_path
        return labels

    def scores(self, sequences: SequenceBatch) -> np.ndarray:
        """Return the emission score of each label at each packed position."""
        return _compute_emission_scores(
            _build_incidence_matrix(self.features, sequences), self.weights, sequences
        )

    @classmethod
    def fit(
        cls,
        sequences: SequenceBatch,
        labels: np.ndarray,
        n_labels: int,
        ridge: float = 0.2,
    ) -> "ChainCrf":
        """Maximize the conditional log-likelihood with an L2 penalty of ``ridge / 2`` times the squared weights."""
        feature_names = sorted(
            {name for description in sequences.descriptions for name in description}
        )
        features = {name: idx for idx, name in enumerate(feature_names)}
        incidence = _build_incidence_matrix(features, sequences)
        labels = labels[sequences.order]
        one_hot = np.eye(n_labels)[labels]
        observed_counts = sum(
            (one_hot[a].T @ one_hot[b] for a, b in sequences.steps()),
            np.zeros((n_labels, n_labels)),
        )
        flat_indices = [
            (types[:, None] * n_labels + np.arange(n_labels)).ravel()
            for types in sequences.neighbours
        ]

        def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights, transitions = np.split(parameters, [-(n_labels**2)])
            return weights.reshape(
                len(_CONTEXT_OFFSETS), len(features), n_labels
            ), transitions.reshape(n_labels, n_labels)

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(parameters)
            scores = _compute_emission_scores(incidence, weights, sequences)
            log_partition, marginals, expected_counts = forward_backward(
                scores, transitions, sequences
            )
            loss = (
                log_partition
                - np.vdot(scores, one_hot)
                - np.vdot(transitions, observed_counts)
            )
            residuals = (marginals - one_hot).ravel()
            type_grad = np.array(
                [
                    np.bincount(idx, residuals, len(incidence) * n_labels)
                    for idx in flat_indices
                ]
            )
            feature_grad = incidence.T @ type_grad.reshape(
                len(_CONTEXT_OFFSETS), len(incidence), n_labels
            )
            gradient = np.concatenate(
                [feature_grad.ravel(), (expected_counts - observed_counts).ravel()]
            )
            return (
                loss + ridge / 2 * parameters @ parameters,
                gradient + ridge * parameters,
            )

        initial_parameters = np.zeros(
            (len(_CONTEXT_OFFSETS) * len(features) + n_labels) * n_labels
        )
        return cls(
            features,
            *unpack(_minimize_lbfgs(compute_loss_and_gradient, initial_parameters)),
        )


def _build_incidence_matrix(
    features: dict[str, int], sequences: SequenceBatch
) -> np.ndarray:
    """Build a boolean (token type, feature) matrix, ignoring unknown features."""
    incidence = np.zeros((len(sequences.descriptions), len(features)), bool)
    for token_type, description in enumerate(sequences.descriptions):
        incidence[
            token_type, [features[name] for name in description if name in features]
        ] = True
    return incidence


def _compute_emission_scores(
    incidence: np.ndarray, weights: np.ndarray, sequences: SequenceBatch
) -> np.ndarray:
    scores = np.zeros((len(sequences.order), weights.shape[2]))
    for type_scores, token_types in zip(incidence @ weights, sequences.neighbours):
        scores += type_scores.take(token_types, axis=0)
    return scores


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, sequences: SequenceBatch
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, per-position label marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores - max_scores)
    transition_potentials = np.exp(transitions)
    scales = potentials.sum(axis=1, keepdims=True)
    forward = potentials / scales
    for prev, curr in sequences.steps():
        unnormalized = forward[prev] @ transition_potentials * potentials[curr]
        scales[curr] = unnormalized.sum(axis=1, keepdims=True)
        forward[curr] = unnormalized / scales[curr]
    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(transition_potentials)
    for prev, curr in sequences.steps(backwards=True):
        message = potentials[curr] * backward[curr] / scales[curr]
        backward[prev] = message @ transition_potentials.T
        pair_sums += forward[prev].T @ message
    return (
        float(np.log(scales).sum() + max_scores.sum()),
        forward * backward,
        pair_sums * transition_potentials,
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float = 1e-4,
    max_steps: int = 1000,
) -> np.ndarray:
    """Run L-BFGS on a strictly convex objective until its relative decrease over five steps is within ``tolerance``."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    losses = deque([loss], maxlen=6)
    for _ in range(max_steps):
        if (
            np.linalg.norm(gradient) < 1e-6
            or len(losses) == 6
            and losses[0] - loss <= tolerance * abs(loss)
        ):
            return x
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (
            not (trial := objective(x + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
        losses.append(loss)
    warnings.warn(
        f"the fit did not converge in {max_steps} steps", RuntimeWarning, stacklevel=3
    )
    return x
