"""A binary linear-chain conditional random field (CRF) over flat token arrays.

The score of a label sequence is the sum of the emission scores of its positive tokens, plus a
transition score for each pair of adjacent positive tokens. With two labels, the other three
transition scores can be absorbed into that score and the emission bias.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_SCORE = 30
_PRECISION = 1e-9


def compute_marginals(
    emissions: np.ndarray, transition: float, same_chain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute token and adjacent-pair marginals of the positive label using forward-backward.

    ``same_chain[i]`` indicates whether token ``i + 1`` is in the same chain as token ``i``.
    """
    odds = np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
    transition_factor = np.exp(transition)
    forward = _forward_pass(odds, transition_factor, same_chain)
    backward = _forward_pass(odds[::-1], transition_factor, same_chain[::-1])[::-1]
    unary = forward * backward / odds
    pairwise = transition_factor * forward[:-1] * backward[1:]
    return unary / (1 + unary), same_chain * pairwise / (
        1 + forward[:-1] + backward[1:] + pairwise
    )


def minimise_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], initial: np.ndarray, steps: int
) -> np.ndarray:
    """Minimise with Rprop, increasing each weight's step size while its gradient keeps its sign.

    Only gradient signs are used, so weights of rare and common features converge equally fast.
    """
    weights = initial.copy()
    step_sizes = np.full(len(initial), 0.1)
    prev_signs = np.zeros(len(initial))
    for _ in range(steps):
        signs = np.sign(gradient(weights))
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        weights -= prev_signs * step_sizes
    return weights


def _forward_pass(
    odds: np.ndarray, transition_factor: float, same_chain: np.ndarray
) -> np.ndarray:
    """Compute each token's odds conditioned on the tokens up to and including it.

    The recurrence is vectorised over all positions, then reapplied wherever its input changed.
    It is a contraction, so it converges to the sequential result in a few iterations regardless
    of chain length.
    """
    messages = odds.copy()
    has_next = np.append(same_chain, False)
    senders = np.flatnonzero(same_chain)
    while senders.size:
        incoming = messages[senders]
        receivers = senders + 1
        updated = odds[receivers] * (1 + transition_factor * incoming) / (1 + incoming)
        changed = np.abs(updated - messages[receivers]) > _PRECISION * (1 + updated)
        messages[receivers] = updated
        senders = receivers[changed & has_next[receivers]]
    return messages
