"""A gated recurrent unit (GRU) network that predicts the next symbol with a class-based hierarchical softmax."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# End-of-document symbol. As an input, it resets the hidden state to start the next document.
END = 0
# Approximate number of symbols per scoring window, summed over all documents in the batch.
_SCORING_BLOCK = 1 << 14
# Number of hidden states per class softmax block, chosen to fit in the CPU cache.
_CACHED_COLUMNS = 1 << 10
# Logits up to this magnitude can be exponentiated and summed in float32 without overflow.
_TAME_LOGIT = 75


class Weights(NamedTuple):
    """Views into a flat parameter vector. The three gates are reset, update and candidate."""

    inputs: (
        np.ndarray
    )  # (gates, symbols, units): embeddings fused with each gate's input weights
    recurrent: np.ndarray  # (gates, units, units)
    classes: np.ndarray  # (classes, units + 1): the last column is the bias
    symbols: np.ndarray  # (symbols, units + 1): the last column is the bias


class _ForwardCache(NamedTuple):
    """Activations of one window saved for the backward pass, for each time step and sequence in the batch."""

    before: list[np.ndarray]
    gates: np.ndarray
    recalled: list[np.ndarray]
    after: np.ndarray


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grad: np.ndarray | None,
    is_exp_safe: bool,
) -> tuple:
    """Return the target log probabilities and, if `grad` is given, the loss gradient for each state.

    States are column vectors, and the weight gradient is accumulated into `grad`. Unless `is_exp_safe` is set,
    the maximum logit is subtracted to prevent overflow.
    """
    target_idx = targets, np.arange(len(targets))
    scores = weights @ states
    if not is_exp_safe:
        scores -= scores.max(axis=0)
    target_logits = scores[target_idx]
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if grad is None:
        return target_logits - np.log(sum_exp), None
    scores /= sum_exp
    scores[target_idx] -= 1
    grad += scores @ states.T
    return target_logits - np.log(sum_exp), scores.T @ weights[:, :-1]


class GRUNetwork:
    """A GRU language model, initialized to predict the unigram distribution of `counts` regardless of context."""

    def __init__(self, counts: np.ndarray, units: int, seed: int = 0) -> None:
        # Binning by equal sums of square-root counts keeps frequent symbols, which come first, in small classes.
        sqrt_counts = np.sqrt(counts)
        bins = np.floor(
            (np.cumsum(sqrt_counts) - sqrt_counts / 2)
            / sqrt_counts.sum()
            * np.sqrt(len(counts) / 2)
        )
        _, starts, class_ids = np.unique(bins, return_index=True, return_inverse=True)
        self._class_of = class_ids.astype(np.int16)
        self._class_bounds = np.append(starts, len(counts)).tolist()
        self._shapes = [
            (3, len(counts), units),
            (3, units, units),
            (len(starts), units + 1),
            (len(counts), units + 1),
        ]
        self.units = units
        self.values = np.zeros(sum(map(np.prod, self._shapes)), np.float32)

        rng = np.random.default_rng(seed)
        weights = self.view(self.values)
        weights.inputs[2] = rng.normal(0, 0.3, weights.inputs[2].shape)
        # Bias the update gate towards retaining the previous hidden state.
        weights.inputs[1] = 2.0
        weights.recurrent[:] = rng.normal(
            0, 0.3 / np.sqrt(units), weights.recurrent.shape
        )
        class_counts = np.add.reduceat(counts, starts)
        weights.classes[:, -1] = np.log(class_counts / counts.sum())
        weights.symbols[:, -1] = np.log(counts / class_counts[class_ids])

    def view(self, values: np.ndarray) -> Weights:
        parts = np.split(
            values, np.cumsum([np.prod(shape) for shape in self._shapes[:-1]])
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        # Keep each step's gates contiguous in memory so that small NumPy operations stay fast.
        embedding_idx = inputs[:, None] + np.arange(3)[:, None] * len(self._class_of)
        gates = weights.inputs.reshape(-1, self.units).take(embedding_idx, axis=0)
        cache = _ForwardCache(
            [], gates, [], np.empty((*inputs.shape, self.units), gates.dtype)
        )
        carry_mask = inputs != END
        for step, carry_all in enumerate(carry_mask.all(axis=1).tolist()):
            if not carry_all:
                state = state.copy()
                state[~carry_mask[step]] = 0
            hidden_proj = state @ weights.recurrent
            sigmoid_gates = gates[step, :2]
            candidate = gates[step, 2]
            candidate_proj = hidden_proj[2]
            sigmoid_gates += hidden_proj[:2]
            _sigmoid_in_place(sigmoid_gates)
            candidate += sigmoid_gates[0] * candidate_proj
            np.tanh(candidate, out=candidate)
            cache.before.append(state)
            cache.recalled.append(candidate_proj)
            state = np.add(
                candidate, sigmoid_gates[1] * (state - candidate), out=cache.after[step]
            )
        return cache

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grad: Weights | None,
    ) -> tuple:
        """Apply `_softmax` over the classes and then over the symbols in each target's class."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        classes, targets = classes[order], targets[order]
        features = np.ones((self.units + 1, len(order)), states.dtype)
        features[:-1] = states.take(order, axis=0).T
        log_probs = np.zeros(len(order))
        state_grads = grad and np.zeros_like(states)
        # Hidden states lie in [-1, 1], so the L1 norm of a weight row bounds its logit.
        is_exp_safe = (
            max(np.abs(w).sum(axis=1).max() for w in (weights.classes, weights.symbols))
            < _TAME_LOGIT
        )

        def accumulate(
            w: np.ndarray, w_grad: np.ndarray | None, batch: slice, labels: np.ndarray
        ) -> None:
            batch_log_probs, batch_grads = _softmax(
                w, features[:, batch], labels, w_grad, is_exp_safe
            )
            log_probs[batch] += batch_log_probs
            if grad:
                state_grads[batch] += batch_grads

        for start in range(0, len(order), _CACHED_COLUMNS):
            block = slice(start, start + _CACHED_COLUMNS)
            accumulate(weights.classes, grad and grad.classes, block, classes[block])
        class_runs = pairwise(
            np.searchsorted(classes, np.arange(len(self._class_bounds))).tolist()
        )
        for (start, end), (low, high) in zip(class_runs, pairwise(self._class_bounds)):
            if start < end and high - low > 1:
                run, members = slice(start, end), slice(low, high)
                accumulate(
                    weights.symbols[members],
                    grad and grad.symbols[members],
                    run,
                    targets[run] - low,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grad and state_grads.take(
            inverse_order, axis=0
        )

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        state_grads: np.ndarray,
        out: Weights,
    ) -> None:
        recurrent_t = weights.recurrent.transpose(0, 2, 1).copy()
        gate_grads = np.empty_like(cache.gates[0])
        flat_idx = np.arange(out.inputs[0].size).reshape(-1, self.units)
        recurrent_grad = 0
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step]
            grad = state_grads[step] + recurrent_grad
            direct_grad = grad * update
            grad -= direct_grad
            np.multiply(grad, 1 - candidate * candidate, out=gate_grads[2])
            np.multiply(
                grad * update, cache.before[step] - candidate, out=gate_grads[1]
            )
            candidate_proj_grad = gate_grads[2] * reset
            np.multiply(
                candidate_proj_grad * cache.recalled[step], 1 - reset, out=gate_grads[0]
            )
            scatter_idx = flat_idx.take(inputs[step], axis=0).ravel()
            for embedding_grad, gate_grad in zip(out.inputs, gate_grads):
                np.add.at(embedding_grad.ravel(), scatter_idx, gate_grad.ravel())
            gate_grads[2] = candidate_proj_grad
            out.recurrent[:] += cache.before[step].T @ gate_grads
            recurrent_grad = sum(gate_grads @ recurrent_t, direct_grad)
            recurrent_grad[inputs[step] == END] = 0

    def gradient(
        self,
        values: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple:
        """Return the summed loss of one window, its gradient with respect to `values`, and the final hidden state.

        `inputs` and `targets` have shape (steps, batch size), and negative targets are padding. Backpropagation
        through time is truncated, so no gradient flows into the initial `state`.
        """
        grad = np.zeros_like(values)
        weights, out = self.view(values), self.view(grad)
        cache = self._forward(weights, inputs, state)
        non_padding = slice(None) if targets.min() >= 0 else targets.ravel() >= 0
        states = cache.after.reshape(-1, self.units)
        state_grads = np.zeros_like(states)
        log_probs, state_grads[non_padding] = self._predict(
            weights, states[non_padding], targets.ravel()[non_padding], out
        )
        self._backward(
            weights, inputs, cache, state_grads.reshape(cache.after.shape), out
        )
        return -log_probs.sum(), grad, cache.after[-1]

    def gradients(
        self, values: np.ndarray, symbols: np.ndarray, batch_size: int, window: int
    ) -> Iterator[np.ndarray]:
        """Split a stream of documents into `batch_size` parallel sequences and yield the gradient of each window.

        The hidden state carries over between windows. The caller updates `values` in place between iterations.
        """
        padding = -len(symbols) % batch_size
        targets = (
            np.pad(symbols, (0, padding), constant_values=-1)
            .reshape(batch_size, -1)
            .T.copy()
        )
        inputs = (
            np.pad(symbols[:-1], (1, padding), constant_values=END)
            .reshape(batch_size, -1)
            .T.copy()
        )
        state = np.zeros((batch_size, self.units), values.dtype)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            _, grad, state = self.gradient(values, inputs[steps], targets[steps], state)
            yield grad

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document, from its first symbol through END.

        Each document is a separate sequence in the batch, and its hidden state carries over between windows.
        """
        weights = self.view(self.values)
        order = np.argsort(-np.diff(offsets), kind="stable")
        positions = offsets[:-1][order]
        ends = offsets[1:][order]
        totals = np.zeros(len(order))
        state = np.zeros((len(order), self.units), self.values.dtype)
        while n_active := np.count_nonzero(positions < ends):
            positions = positions[:n_active]
            ends = ends[:n_active]
            state = state[:n_active]
            # End the window once a quarter of its sequences have finished, to limit padding.
            n_steps = min(
                max(1, _SCORING_BLOCK // n_active),
                (ends - positions)[n_active * 3 // 4],
            )
            window = positions + np.arange(n_steps)[:, None]
            cache = self._forward(
                weights, symbols[np.minimum(window, ends - 1) - 1], state
            )
            non_padding = np.flatnonzero(window < ends)
            states = cache.after.reshape(-1, self.units).take(non_padding, axis=0)
            log_probs, _ = self._predict(
                weights, states, symbols[window.ravel()[non_padding]], None
            )
            totals[order[:n_active]] += np.bincount(
                non_padding % n_active, log_probs, n_active
            )
            positions = positions + n_steps
            state = cache.after[-1]
        return totals
