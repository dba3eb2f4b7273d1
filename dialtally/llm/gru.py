"""A GRU network for next-symbol prediction, with a class-factored softmax output.

Symbols are indexed by descending frequency and split into classes. The network predicts the class
and then the symbol within it, so a token costs two small softmaxes instead of one over all symbols.
Documents are packed into a batch of sequences, which is processed one window of steps at a time.
The hidden state carries over between windows and is reset only at document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from dialtally.llm.arrays import lengths_to_offsets, ranges, run_starts
from dialtally.llm.learning import Adam, Weights, sigmoid

_MAX_TRAINING_LANES = 512
_MIN_LANE_STEPS = 1024
_SCORED_TOKENS = 2**13
# Hidden states are in [-1, 1], so clipping the output weights prevents softmax overflow.
_MAX_LOGIT = 80


class Gru:
    """GRU language model, initialised to predict each symbol in proportion to ``masses``.

    ``masses`` must be non-increasing. ``end`` is the end-of-document symbol.
    """

    def __init__(self, masses: np.ndarray, end: int, hidden: int, classes: int):
        self.end, self.hidden = end, hidden
        # Binning by sqrt frequency puts frequent symbols in small classes, which reduces compute.
        sqrt_freq = np.sqrt(masses)
        starts = run_starts(
            (classes * (sqrt_freq.cumsum() - sqrt_freq) / sqrt_freq.sum()).astype(int)
        )
        self._class_bounds = [*starts.tolist(), len(masses)]
        # Padding indexes the last entry, which has its own class.
        class_sizes = np.diff([*self._class_bounds, len(masses) + 1])
        self._class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        )
        class_masses = np.add.reduceat(masses, starts)

        rng = np.random.default_rng(0)
        # Axis 0 of the embedding and recurrent weights: update gate, reset gate, candidate state.
        embedding = rng.normal(0, 0.2, (3, len(masses), hidden))
        embedding[0] += np.linspace(-1, 4, hidden)
        weights = {
            "embedding": embedding,
            "recurrent": rng.normal(0, 0.3 / hidden**0.5, (3, hidden, hidden)),
            "class": _init_output_layer(class_masses / masses.sum(), hidden),
            "symbol": _init_output_layer(
                masses / class_masses[self._class_of[:-1]], hidden
            ),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def learn(
        self, symbols: np.ndarray, optimiser: Adam, bptt_steps: int, lr: float
    ) -> None:
        """Train for one pass over concatenated documents, truncating BPTT at ``bptt_steps``."""
        batch_size = min(len(symbols) // _MIN_LANE_STEPS + 1, _MAX_TRAINING_LANES)
        batch = self._lay_out(
            symbols, np.arange(len(symbols)), -(-len(symbols) // batch_size)
        )
        state = np.zeros((batch.shape[2], self.hidden), np.float32)
        clip_limits = (
            _MAX_LOGIT / 2 / np.array([self.hidden] * self.hidden + [1], np.float32)
        )
        for start in range(0, batch.shape[1], bptt_steps):
            _, grads, state = self.backpropagate(
                *batch[:, start : start + bptt_steps], state
            )
            optimiser.step(grads, lr)
            for layer in (self.weights["class"], self.weights["symbol"]):
                np.clip(layer, -clip_limits, clip_limits, out=layer)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's log probability given its prefix, for concatenated documents."""
        seq_len = int(lengths.max())
        places = ranges(_pack_sequences(lengths, seq_len), lengths)
        batch = self._lay_out(symbols, places, seq_len)
        batch_size = batch.shape[2]
        state, log_probs = np.zeros((batch_size, self.hidden), np.float32), np.zeros(
            (seq_len, batch_size)
        )
        window = _SCORED_TOKENS // batch_size + 1
        for start in range(0, seq_len, window):
            inputs, targets = batch[:, start : start + window]
            states = np.stack([step[0] for step in self._unroll(inputs, state)])
            state, log_probs[start : start + window] = states[-1], self._predict(
                states, targets
            )
        return log_probs.T.ravel()[places]

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return a window's mean loss, gradients and final state. Negative targets are padding."""
        activations = list(self._unroll(inputs, state))
        states = np.stack([step[0] for step in activations])
        grads = {name: np.zeros_like(value) for name, value in self.weights.items()}
        grads["states"] = np.zeros_like(states)
        loss = -self._predict(states, targets, grads).sum()
        state_grads = grads.pop("states")

        gate_grads = np.empty((3, *states.shape), states.dtype)
        recurrent_t = self.weights["recurrent"].transpose(0, 2, 1).copy()
        hidden_grad = np.zeros_like(state)
        for step in reversed(range(len(activations))):
            _, prev_state, (update, reset), hidden_proj, candidate = activations[step]
            hidden_grad += state_grads[step]
            candidate_grad = hidden_grad * (1 - update)
            preact_grads = gate_grads[:, step]
            preact_grads[0] = candidate_grad * (prev_state - candidate) * update
            preact_grads[2] = candidate_grad * (1 - candidate * candidate)
            proj_grad = preact_grads[2] * reset
            preact_grads[1] = proj_grad * hidden_proj * (1 - reset)
            hidden_grad *= update
            for gate, upstream_grad in enumerate(
                [preact_grads[0], preact_grads[1], proj_grad]
            ):
                grads["recurrent"][gate] += prev_state.T @ upstream_grad
                hidden_grad += upstream_grad @ recurrent_t[gate]
            hidden_grad[inputs[step] == self.end] = 0

        flat_indices = (
            inputs.reshape(-1, 1) * self.hidden + np.arange(self.hidden)
        ).ravel()
        for grad, preact_grads in zip(grads["embedding"], gate_grads, strict=True):
            grad[:] = np.bincount(
                flat_indices, preact_grads.ravel(), grad.size
            ).reshape(grad.shape)
        mean_grads = {name: grad / inputs.size for name, grad in grads.items()}
        return loss / inputs.size, mean_grads, states[-1]

    def _lay_out(
        self, symbols: np.ndarray, places: np.ndarray, seq_len: int
    ) -> np.ndarray:
        """Build padded, time-major inputs and targets, with symbols at flat indices ``places``."""
        batch = np.empty((2, (places.max() // seq_len + 1) * seq_len), np.int32)
        batch[0], batch[1] = self.end, -1
        batch[0, places], batch[1, places] = np.roll(symbols, 1), symbols
        return batch.reshape(2, -1, seq_len).transpose(0, 2, 1).copy()

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's new hidden state and the activations needed for backpropagation."""
        embedded = self.weights["embedding"].take(inputs, 1)
        recurrent = self.weights["recurrent"]
        state_mask = (inputs != self.end)[:, :, None].astype(state.dtype)
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            hidden_proj = prev_state @ recurrent
            gates = sigmoid(embedded[:2, step] + hidden_proj[:2])
            candidate = np.tanh(embedded[2, step] + gates[1] * hidden_proj[2])
            state = candidate + gates[0] * (prev_state - candidate)
            yield state, prev_state, gates, hidden_proj[2], candidate

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Weights | None = None
    ) -> np.ndarray:
        """Return the targets' log probabilities (0 for padding), populating ``grads`` if given."""
        # Sort by class so that each class's tokens are contiguous and padding comes last.
        classes = self._class_of[targets].ravel()
        offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(self._class_bounds))[:-1]
        )
        order = np.argsort(classes, kind="stable")[: offsets[-1]]
        inputs = np.ones((len(order), self.hidden + 1), states.dtype)
        inputs[:, :-1] = states.reshape(-1, self.hidden).take(order, 0)

        layers = {
            "class": (classes[order], [0, len(order)], [0, len(offsets) - 1]),
            "symbol": (targets.ravel()[order], offsets.tolist(), self._class_bounds),
        }
        log_probs = np.zeros(targets.size)
        total = 0
        input_grads = 0
        for name, groups in layers.items():
            weight_grad = None if grads is None else grads[name]
            layer_log_probs, layer_grads = _grouped_log_softmax(
                self.weights[name], inputs, *groups, weight_grad
            )
            total = total + layer_log_probs
            input_grads = input_grads + layer_grads
        log_probs[order] = total
        if grads is not None:
            grads["states"].reshape(-1, self.hidden)[order] = input_grads[:, :-1]
        return log_probs.reshape(targets.shape)


def _grouped_log_softmax(
    weights: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    row_offsets: list[int],
    unit_offsets: list[int],
    weight_grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | int]:
    """Return target log probabilities, normalising each group of rows over its own output units.

    If ``weight_grad`` is given, populate it and also return the loss gradient for the inputs.
    """
    log_probs = np.empty(len(inputs), inputs.dtype)
    ones = np.ones(len(weights), inputs.dtype)
    input_grads = 0 if weight_grad is None else np.empty_like(inputs)
    for (start, end), (unit_start, unit_end) in zip(
        pairwise(row_offsets), pairwise(unit_offsets), strict=True
    ):
        group_weights = weights[unit_start:unit_end]
        rows = inputs[start:end]
        target_idx = (targets[start:end] - unit_start) * np.int64(
            len(rows)
        ) + np.arange(len(rows))
        values = group_weights @ rows.T
        target_logits = values.take(target_idx)
        exp_sums = ones[unit_start:unit_end] @ np.exp(values, out=values)
        log_probs[start:end] = target_logits - np.log(exp_sums)
        if weight_grad is not None:
            values *= 1 / exp_sums
            values.reshape(-1)[target_idx] -= 1
            np.matmul(values, rows, out=weight_grad[unit_start:unit_end])
            np.matmul(values.T, group_weights, out=input_grads[start:end])
    return log_probs, input_grads


def _init_output_layer(probs: np.ndarray, hidden: int) -> np.ndarray:
    """Return weights that predict ``probs`` for any hidden state. The last column is the bias."""
    return np.column_stack([np.zeros((len(probs), hidden)), np.log(probs)])


def _pack_sequences(lengths: np.ndarray, seq_len: int) -> np.ndarray:
    """Pack documents, unsplit, into sequences of ``seq_len`` and return their start offsets."""
    starts, offset = np.empty_like(lengths), 0
    for doc_idx in np.argsort(-lengths).tolist():
        if offset % seq_len + lengths[doc_idx] > seq_len:
            offset += -offset % seq_len
        starts[doc_idx] = offset
        offset += lengths[doc_idx]
    return starts
