"""A bidirectional LSTM that labels every step of a sequence, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class BiLstm:
    """Weights of two LSTMs (one reads forwards, one backwards) and of the label that both vote on.

    Inputs have the shape (steps, sequences, features) and a mask (steps,
    sequences) that is 1 where a sequence has a step.  Sequences are padded at
    the end; a reader keeps its state over padding.
    """

    inputs: list[np.ndarray]
    states: list[np.ndarray]
    biases: list[np.ndarray]
    label: np.ndarray

    @classmethod
    def fresh(cls, features: int, units: int, seed: int = 7) -> BiLstm:
        random = np.random.default_rng(seed)

        def weights(rows: int, columns: int) -> np.ndarray:
            return (random.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        bias = np.zeros(4 * units, np.float32)
        bias[units : 2 * units] = 1  # remember by default
        return cls(
            [weights(features, 4 * units) for _ in range(2)],
            [weights(units, 4 * units) for _ in range(2)],
            [bias.copy() for _ in range(2)],
            np.append(weights(2 * units, 1)[:, 0], np.float32(0)),
        )

    @property
    def units(self) -> int:
        return self.states[0].shape[0]

    def _read(self, way: int, x: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states of one reader; ``trace`` gathers what the backward pass needs."""
        steps, count, _ = x.shape
        n = self.units
        seen = (x.reshape(steps * count, -1) @ self.inputs[way] + self.biases[way]).reshape(steps, count, 4 * n)
        h, c = np.zeros((count, n), np.float32), np.zeros((count, n), np.float32)
        out = np.zeros((steps, count, n), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            z = seen[t] + h @ self.states[way]
            gates = _sigmoid(z[:, : 3 * n])
            i, f, o, g = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :], np.tanh(z[:, 3 * n :])
            m = mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if trace is not None:
                trace.append((t, m, i, f, o, g, c, h, squashed))
            c = m * new + (1 - m) * c
            h = m * (o * squashed) + (1 - m) * h
            out[t] = h
        return out

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance of label 1 for every step."""
        both = np.concatenate([self._read(way, x, mask) for way in range(2)], axis=2)
        return _sigmoid(both @ self.label[:-1] + self.label[-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean cross entropy, in the order of :meth:`parameters`."""
        traces: list[list] = [[], []]
        both = np.concatenate([self._read(way, x, mask, traces[way]) for way in range(2)], axis=2)
        off = (_sigmoid(both @ self.label[:-1] + self.label[-1]) - labels) * mask / max(1.0, float(mask.sum()))
        n = self.units
        slopes = {"inputs": [], "states": [], "biases": []}
        for way in range(2):
            down = off[:, :, None] * self.label[way * n : (way + 1) * n]
            dz_all = np.zeros((*x.shape[:2], 4 * n), np.float32)
            d_states = np.zeros_like(self.states[way])
            dh, dc = np.zeros((x.shape[1], n), np.float32), np.zeros((x.shape[1], n), np.float32)
            for t, m, i, f, o, g, c, h, squashed in reversed(traces[way]):
                dh = dh + down[t]
                inner = dc * m + dh * m * o * (1 - squashed**2)
                dz = np.concatenate(
                    [inner * g * i * (1 - i), inner * c * f * (1 - f), dh * m * squashed * o * (1 - o), inner * i * (1 - g**2)], axis=1
                )
                dz_all[t] = dz
                d_states += h.T @ dz
                dh = dh * (1 - m) + dz @ self.states[way].T
                dc = dc * (1 - m) + inner * f
            flat = dz_all.reshape(-1, 4 * n)
            slopes["inputs"].append(x.reshape(len(flat), -1).T @ flat)
            slopes["states"].append(d_states)
            slopes["biases"].append(flat.sum(axis=0))
        label = np.append(np.einsum("tsu,ts->u", both, off), off.sum())
        return [*slopes["inputs"], *slopes["states"], *slopes["biases"], label]

    def parameters(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, *self.biases, self.label]

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int, rate: float = 0.01) -> None:
        """Adam over (inputs, mask, labels) batches."""
        weights = self.parameters()
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        turn = 0
        for _ in range(rounds):
            for batch in batches:
                turn += 1
                for w, slope, m, v in zip(weights, self.gradients(*batch), first, second, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope**2 - v)
                    w -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
