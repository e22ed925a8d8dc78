"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. Its update gate is 0, so it leaves the hidden state unchanged.
PADDING = 256
_SYMBOLS = PADDING + 1
_CLOSED_GATE_LOGIT = -1000.0
# Decay rates of Adam's two moment estimates.
_BETAS = (0.9, 0.99)


class Network(NamedTuple):
    """GRU weights. Gates are ordered update, reset, candidate; directions are forward, backward."""

    inputs: np.ndarray  # Axes: (gate, direction * symbol, unit)
    recurrent: np.ndarray  # Axes: (gate, direction, unit, unit)
    outputs: np.ndarray  # Axes: (direction, label, unit)
    bias: np.ndarray  # Axes: (label,)


def init_network(n_units: int, n_labels: int, rng: np.random.Generator) -> Network:
    """Initialize a random network, varying the update gate biases so that units have different memory timescales."""
    inputs = rng.normal(0, 0.3, (3, 2 * _SYMBOLS, n_units))
    inputs[0] -= np.linspace(0, 3, n_units)
    inputs[0, PADDING::_SYMBOLS] = _CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, 0.5 * n_units**-0.5, (3, 2, n_units, n_units))
    outputs = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, outputs, np.zeros(n_labels))
        )
    )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs`` with axes ``(step, direction, window)``."""
    forward = windows.T.astype(np.intp)
    return np.ascontiguousarray(np.stack([forward, forward[::-1] + _SYMBOLS], axis=1))


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Apply ``scale * sigmoid(scale * x)`` in place. A scale of 2 is a cheaper way to compute ``tanh(x) + 1``."""
    values *= -scale
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _steps(
    network: Network, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the new hidden state, the three gates and the candidate's recurrent term for each time step."""
    state = np.zeros(
        (*symbols.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_symbols in symbols:
        gates = network.inputs.take(step_symbols, axis=1)
        recurrent_terms = state @ network.recurrent
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        sigmoid_gates += recurrent_terms[:2]
        _scaled_sigmoid_inplace(sigmoid_gates, 1)
        candidate += reset * recurrent_terms[2]
        _scaled_sigmoid_inplace(candidate, 2)
        candidate -= 1
        state = state + update * (candidate - state)
        yield state, gates, recurrent_terms[2]


def _align_states(states: list[np.ndarray]) -> np.ndarray:
    """Align the forward and backward states by position, with axes ``(direction, position * window, unit)``."""
    forward = [state[0] for state in states]
    backward = [state[1] for state in reversed(states)]
    return np.concatenate(forward + backward).reshape(2, -1, states[0].shape[-1])


def _label(network: Network, states: np.ndarray) -> np.ndarray:
    scores = (
        network.outputs[0] @ states[0].T
        + network.outputs[1] @ states[1].T
        + network.bias[:, None]
    )
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return the predicted probabilities with axes ``(label, position, window)``."""
    states = [state for state, _, _ in _steps(network, _bidirectional_indices(windows))]
    return _label(network, _align_states(states)).reshape(-1, *windows.T.shape)


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean cross-entropy over non-padding bytes, and its gradient by backpropagation through time."""
    symbols = _bidirectional_indices(windows)
    states, gates, recurrent_terms = zip(*_steps(network, symbols))
    aligned_states = _align_states(states)
    errors = _label(network, aligned_states)
    is_byte = (windows.T != PADDING).ravel()
    target_indices = np.tile(labels, len(symbols)), np.arange(len(is_byte))
    loss = -np.log(errors[target_indices][is_byte] + 1e-30).mean()
    errors[target_indices] -= 1
    errors *= is_byte / is_byte.sum()

    d_outputs = (errors.T @ network.outputs).reshape(2, len(symbols), len(windows), -1)
    d_outputs = np.stack([d_outputs[0], d_outputs[1, ::-1]], axis=1)
    previous_states = np.stack([np.zeros_like(states[0]), *states[:-1]])
    update, reset, candidate = np.stack(gates, axis=1)
    # Partial derivatives of the new state with respect to each gate's input and recurrent terms.
    d_candidate = update * (1 - candidate**2)
    d_update = (candidate - previous_states) * update * (1 - update)
    d_reset = d_candidate * np.stack(recurrent_terms) * reset * (1 - reset)
    d_input_terms = np.stack([d_update, d_reset, d_candidate])
    d_recurrent_terms = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

    d_state = 0
    recurrent_transposed = network.recurrent.swapaxes(-1, -2)
    for step in reversed(range(len(symbols))):
        d_state = d_state + d_outputs[step]
        d_input_terms[:, step] *= d_state
        d_recurrent_terms[step] *= d_state
        d_state = d_state * (1 - update[step]) + (
            d_recurrent_terms[step] @ recurrent_transposed
        ).sum(axis=0)

    n_units = previous_states.shape[-1]
    flat_indices = (symbols[..., None] * n_units + np.arange(n_units)).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, d_gate.ravel(), 2 * _SYMBOLS * n_units)
            for d_gate in d_input_terms
        ]
    )
    d_recurrent = (previous_states.swapaxes(-1, -2)[:, None] @ d_recurrent_terms).sum(
        axis=0
    )
    gradient = Network(
        d_inputs.reshape(network.inputs.shape),
        d_recurrent,
        errors @ aligned_states,
        errors.sum(axis=1),
    )
    return float(loss), gradient


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    n_units: int,
    n_steps: int,
    batch_size: int = 48,
    lr: float = 0.04,
) -> Network:
    """Train a network with Adam, gradient clipping, linear learning rate decay and class-balanced sampling."""
    rng = np.random.default_rng(0)
    network = init_network(n_units, labels.max() + 1, rng)
    inv_freq = 1 / np.bincount(labels)[labels]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in _BETAS
    )
    for step, batch in enumerate(
        rng.choice(len(labels), (n_steps, batch_size), p=inv_freq / inv_freq.sum()),
        start=1,
    ):
        _, gradient = loss_and_gradient(network, windows[batch], labels[batch])
        norm = max(np.sqrt(sum(np.square(grad).sum() for grad in gradient)), 1.0)
        step_size = (
            lr
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - _BETAS[1] ** step)
            / (1 - _BETAS[0] ** step)
        )
        for weights, grad, m, v in zip(
            network, gradient, first_moments, second_moments
        ):
            m += (1 - _BETAS[0]) * (grad / norm - m)
            v += (1 - _BETAS[1]) * (np.square(grad / norm) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
