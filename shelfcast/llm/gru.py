"""A bidirectional GRU with attention pooling for scoring windows of words.

Arrays are laid out as (step, direction, feature, window), so that each operation runs over many
windows in contiguous memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights, with gate rows ordered as reset, update and candidate.

    One input feature should be constant to act as the gate bias.
    """

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.5 / shape[-1] ** 0.5).astype(np.float32)

    return {
        "input": sample_weights(2, 3 * hidden_size, input_size),
        "recurrent": sample_weights(2, 3 * hidden_size, hidden_size),
        "attention": sample_weights(2 * hidden_size),
        "output": sample_weights(2 * hidden_size),
    }


def compute_window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Run the forward pass and return one logit per window and a backward function.

    ``inputs`` has shape (step, feature, window). ``mask`` is true for words and false for padding.
    The backward function maps logit gradients to weight and input gradients.
    """
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    activations = weights["input"] @ bidir_inputs
    gates = activations[:, :, : 2 * hidden_size]
    candidates = activations[:, :, 2 * hidden_size :]
    resets = gates[:, :, :hidden_size]
    updates = gates[:, :, hidden_size:]
    states = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
    hidden_projections = []
    for step in range(n_steps):
        recurrent = weights["recurrent"] @ states[step]
        hidden_projections.append(recurrent[:, 2 * hidden_size :])
        gates[step] = 0.5 + 0.5 * np.tanh(
            0.5 * (gates[step] + recurrent[:, : 2 * hidden_size])
        )
        np.tanh(
            candidates[step] + resets[step] * hidden_projections[step],
            out=candidates[step],
        )
        states[step + 1] = candidates[step] + updates[step] * (
            states[step] - candidates[step]
        )

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask, weights["attention"] @ outputs, -1e9)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    logits = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_attention_scores = d_step_logits * (step_logits - logits) * mask
        d_heads = np.stack([d_attention_scores, d_step_logits], axis=1)
        d_outputs = (
            np.stack([weights["attention"], weights["output"]], axis=1) @ d_heads
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_activations = np.empty_like(activations)
        d_recurrent = np.empty_like(activations)
        d_state_next = 0
        for step in reversed(range(n_steps)):
            reset = resets[step]
            update = updates[step]
            candidate = candidates[step]
            d_state = d_states[step] + d_state_next
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_projections[step] * reset * (1 - reset)
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_activations[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1, out=d_recurrent[step]
            )
            d_state_next = (
                d_state * update + weights["recurrent"].mT @ d_recurrent[step]
            )

        d_attention, d_output = (d_heads @ outputs.mT).sum(axis=0)
        gradients = {
            "input": (d_activations @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_recurrent @ states[:-1].mT).sum(axis=0),
            "attention": d_attention,
            "output": d_output,
        }
        d_bidir_inputs = weights["input"].mT @ d_activations
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return logits, backward
