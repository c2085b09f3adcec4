"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array (step, sequence, feature), and a mask of the steps that exist."""
    lengths = np.array(list(map(len, sequences)))
    mask = np.arange(lengths.max())[:, None] < lengths
    data = np.zeros((*mask.shape, sequences[0].shape[1]), dtype=np.float32)
    for i, sequence in enumerate(sequences):
        data[: len(sequence), i] = sequence
    return data, mask


class BlockLabeller:
    """Chance of each item to be wanted, from the whole sequence before and after it."""

    def __init__(self, features: int, hidden: int = 12, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights: dict[str, np.ndarray] = {"out": draw.normal(0, 0.3, (2 * hidden, 1)), "out_bias": np.zeros(1)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = draw.normal(0, 0.15, (features, 4 * hidden))
            self.weights[f"{way}_state"] = draw.normal(0, 0.15, (hidden, 4 * hidden))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # forget gates start open
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _run(self, way: str, data: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction; padding leaves a state as it is."""
        steps, count, _ = data.shape
        inputs = data @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state = memory = np.zeros((count, self.hidden), dtype=np.float32)
        states, trace = np.zeros((steps, count, self.hidden), dtype=np.float32), []
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            gates = inputs[t] + state @ self.weights[f"{way}_state"]
            i, f, o = np.split(sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden :])
            new_memory = f * memory + i * g
            bent = np.tanh(new_memory)
            trace.append((t, i, f, o, g, memory, state, bent))
            here = mask[t][:, None]
            memory, state = np.where(here, new_memory, memory), np.where(here, o * bent, state)
            states[t] = state
        return states, trace

    def chances(self, data: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(way, data, mask)[0] for way in ("ahead", "back")], axis=2)
        return sigmoid(both @ self.weights["out"] + self.weights["out_bias"])[:, :, 0]

    def label(self, sequences: list[np.ndarray], cells: int = 20_000) -> Iterator[tuple[int, np.ndarray]]:
        """(position, labels) of each sequence; those of like length run together, `cells` items or one sequence at a time."""
        order = sorted((i for i in range(len(sequences)) if len(sequences[i])), key=lambda i: len(sequences[i]))
        while order:
            take = max(1, min(len(order), cells // len(sequences[order[-1]])))
            batch, order = order[-take:], order[:-take]
            chances = self.chances(*padded([sequences[i] for i in batch]))
            yield from ((i, chances[: len(sequences[i]), k] > 0.5) for k, i in enumerate(batch))

    def gradients(self, data: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by back-propagation through time."""
        runs = {way: self._run(way, data, mask) for way in ("ahead", "back")}
        both = np.concatenate([states for states, _ in runs.values()], axis=2)
        chances = sigmoid(both @ self.weights["out"] + self.weights["out_bias"])
        error = (chances - wanted[:, :, None]) * mask[:, :, None] / mask.sum()
        found = {"out": np.einsum("tbh,tbo->ho", both, error), "out_bias": error.sum(axis=(0, 1))}
        to_states = np.split(error @ self.weights["out"].T, 2, axis=2)
        for (way, (_, trace)), to_state in zip(runs.items(), to_states):
            recurrent = self.weights[f"{way}_state"]
            d_inputs = np.zeros((*mask.shape, 4 * self.hidden), dtype=np.float32)
            d_recurrent = np.zeros_like(recurrent)
            d_state = d_memory = np.zeros_like(to_state[0])
            for t, i, f, o, g, memory, state, bent in reversed(trace):
                here = mask[t][:, None]
                d_state = d_state + to_state[t]
                d_out = np.where(here, d_state, 0)
                d_new = np.where(here, d_memory + d_out * o * (1 - bent**2), 0)
                d_gates = np.concatenate(
                    [d_new * g * i * (1 - i), d_new * memory * f * (1 - f), d_out * bent * o * (1 - o), d_new * i * (1 - g**2)],
                    axis=1,
                )
                d_inputs[t] = d_gates
                d_recurrent += state.T @ d_gates
                d_state = np.where(here, d_gates @ recurrent.T, d_state)
                d_memory = np.where(here, d_new * f, d_memory)
            found[f"{way}_in"] = np.einsum("tbf,tbg->fg", data, d_inputs, optimize=True)
            found[f"{way}_state"], found[f"{way}_bias"] = d_recurrent, d_inputs.sum(axis=(0, 1))
        return found

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, rate: float = 0.01) -> None:
        """Train by Adam on batches of 32 sequences."""
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = np.random.default_rng(epoch).permutation(len(sequences))
            for at in range(0, len(order), 32):
                batch = order[at : at + 32]
                data, mask = padded([sequences[i] for i in batch])
                wanted = padded([labels[i][:, None] for i in batch])[0][:, :, 0]
                step += 1
                for name, gradient in self.gradients(data, mask, wanted).items():
                    first[name] = 0.9 * first[name] + 0.1 * gradient
                    second[name] = 0.99 * second[name] + 0.01 * gradient**2
                    mean, spread = first[name] / (1 - 0.9**step), second[name] / (1 - 0.99**step)
                    self.weights[name] = (self.weights[name] - rate * mean / (np.sqrt(spread) + 1e-8)).astype(np.float32)
