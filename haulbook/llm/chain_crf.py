"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

The sequences are concatenated and reshaped into equal-length chunks (lanes) that are processed in parallel, so
one very long sequence takes no more steps than many short ones. A lane's incoming message from the previous lane
is initially unknown, so the pass is repeated until convergence, which usually takes one extra pass.
"""

from dataclasses import dataclass

import numpy as np

_LANE_LENGTH = 96
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ForwardBackwardResult:
    """Emission potentials (`own`) and forward (`before`) and backward (`after`) messages, per position and label."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    opens: np.ndarray
    moves: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each position, given the whole sequence."""
        joint = self.before * self.own * self.after
        return joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        non_start_indices = np.flatnonzero(~self.opens)
        forward = (self.before * self.own)[non_start_indices - 1]
        backward = (self.own * self.after)[non_start_indices]
        normalizers = ((forward @ self.moves) * backward).sum(axis=1, keepdims=True)
        return self.moves * ((forward / normalizers).T @ backward)


def forward_backward(
    scores: np.ndarray, log_transitions: np.ndarray, is_start: np.ndarray
) -> ForwardBackwardResult:
    """Compute the forward and backward messages for concatenated sequences.

    `scores` (position, label) and `log_transitions` (from, to) are log-potentials. `is_start` marks sequence starts.
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float32)
    transitions = np.exp(log_transitions - log_transitions.max(), dtype=np.float32)
    is_end = np.roll(is_start, -1)
    return ForwardBackwardResult(
        emissions,
        _propagate_messages(emissions, transitions, is_start),
        _propagate_messages(emissions[::-1], transitions.T, is_end[::-1])[::-1],
        is_start,
        transitions,
    )


def _propagate_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return each position's incoming message from the earlier positions in its sequence."""
    n_positions, n_labels = emissions.shape
    padding = -n_positions % _LANE_LENGTH
    emissions = np.concatenate([emissions, np.ones((padding, n_labels), np.float32)])
    emissions = np.ascontiguousarray(
        emissions.reshape(-1, _LANE_LENGTH, n_labels).transpose(1, 2, 0)
    )
    is_start = (
        np.concatenate([is_start, np.ones(padding, bool)]).reshape(-1, _LANE_LENGTH).T
    )
    lanes_to_reset = [np.flatnonzero(lane_mask) for lane_mask in is_start]

    messages = np.empty_like(emissions)
    incoming = np.ones(emissions.shape[1:], np.float32)
    for _ in range(emissions.shape[2]):
        message = incoming.copy()
        for step in range(_LANE_LENGTH):
            message[:, lanes_to_reset[step]] = 1
            messages[step] = message
            message *= emissions[step]
            message = transitions.T @ (message / message.sum(axis=0))
        next_incoming = np.roll(message, 1, axis=1)
        if np.allclose(next_incoming, incoming, rtol=_TOLERANCE, atol=0):
            break
        incoming = next_incoming
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
