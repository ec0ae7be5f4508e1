"""A character tagger in numpy: a bidirectional LSTM whose tags are chained by a CRF."""

from __future__ import annotations

import numpy as np

#: One input per ASCII character; the rest share three: letters, white space, other.
LETTER, SPACE, OTHER, INPUTS = 128, 129, 130, 131
PAD = 0


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    for i in np.flatnonzero(codes > 127):
        codes[i] = LETTER if text[i].isalpha() else SPACE if text[i].isspace() else OTHER
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Arrays run (time, batch, ...). Gates are in the order input, forget, output, candidate."""

    def __init__(self, tags: int, hidden: int = 24, seed: int = 5):
        rng = np.random.default_rng(seed)
        h = self.hidden = hidden
        self.weights = {
            "transitions": np.zeros((tags, tags)), "output": rng.normal(0, 0.1, (2 * h, tags)), "bias": np.zeros(tags)
        }
        for way in ("right", "left"):
            inputs = rng.normal(0, 0.3, (INPUTS, 4 * h))
            inputs[:, h : 2 * h] += 1  # remember by default
            self.weights |= {f"{way}_in": inputs, f"{way}_state": rng.normal(0, h**-0.5, (h, 4 * h))}

    def _run(self, way: str, chars: np.ndarray) -> list[tuple]:
        """The gates, cells and outputs at each step, in the order of ``chars``."""
        h, w_in, w_state = self.hidden, self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        out = cell = np.zeros((chars.shape[1], h))
        steps = []
        for now in chars:
            z = w_in[now] + out @ w_state
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            before, last = cell, out
            cell = gates[:, h : 2 * h] * cell + gates[:, :h] * new
            out = gates[:, 2 * h :] * np.tanh(cell)
            steps.append((gates, new, before, cell, last, out))
        return steps

    def emissions(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        right, left = self._run("right", chars), self._run("left", chars[::-1])
        states = np.concatenate([np.stack([s[-1] for s in right]), np.stack([s[-1] for s in left])[::-1]], axis=2)
        return states @ self.weights["output"] + self.weights["bias"], states, (right, left)

    def decode(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags, and the probability of each of them at its character."""
        scores, _, _ = self.emissions(chars)
        best, back = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + self.weights["transitions"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + now
        tags, rows = [best.argmax(axis=1)], np.arange(chars.shape[1])
        for pointers in reversed(back):
            tags.append(pointers[rows, tags[-1]])
        tags = np.stack(tags[::-1])
        ahead, behind, total = self._sums(scores)
        return tags, np.take_along_axis(np.exp(ahead + behind - total), tags[:, :, None], 2)[:, :, 0]

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log sums over all tag paths up to each character, after it, and over whole paths."""
        moves = self.weights["transitions"]
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + now)
        for now in scores[:0:-1]:
            behind.append(_log_sum(moves + (now + behind[-1])[:, None, :], 2))
        return np.stack(ahead), np.stack(behind[::-1]), _log_sum(ahead[-1], 1)[:, None]

    def gradients(self, chars: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the gold tags."""
        scores, states, runs = self.emissions(chars)
        moves, (length, batch, _) = self.weights["transitions"], scores.shape
        ahead, behind, total = self._sums(scores)
        rows = np.arange(batch)
        d_scores = np.exp(ahead + behind - total)
        d_moves = np.zeros_like(moves)
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :]
            d_moves += np.exp(pair - total[:, :, None]).sum(axis=0)
            np.subtract.at(d_moves, (gold[t - 1], gold[t]), 1)
        for t in range(length):
            d_scores[t, rows, gold[t]] -= 1
        grads = {
            "transitions": d_moves, "bias": d_scores.sum(axis=(0, 1)), "output": np.einsum("tbh,tbk->hk", states, d_scores)
        }
        d_states = d_scores @ self.weights["output"].T
        h = self.hidden
        for way, order, steps, d_out in (
            ("right", chars, runs[0], d_states[:, :, :h]),
            ("left", chars[::-1], runs[1], d_states[::-1, :, h:]),
        ):
            w_state = self.weights[f"{way}_state"]
            d_inputs, d_state = [], np.zeros_like(w_state)
            d_last, d_cell = np.zeros((batch, h)), np.zeros((batch, h))
            for t in reversed(range(length)):
                gates, new, before, cell, last, _ = steps[t]
                i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
                d, bent = d_out[t] + d_last, np.tanh(cell)
                d_cell = d_cell + d * o * (1 - bent**2)
                d_z = np.concatenate(
                    [d_cell * new * i * (1 - i), d_cell * before * f * (1 - f), d * bent * o * (1 - o), d_cell * i * (1 - new**2)],
                    axis=1,
                )
                d_inputs.append(d_z)
                d_state += last.T @ d_z
                d_last, d_cell = d_z @ w_state.T, d_cell * f
            used, d_in = order[::-1].ravel(), np.zeros_like(self.weights[f"{way}_in"])
            by_char = np.argsort(used, kind="stable")
            present, starts = np.unique(used[by_char], return_index=True)
            d_in[present] = np.add.reduceat(np.concatenate(d_inputs)[by_char], starts)
            grads |= {f"{way}_in": d_in, f"{way}_state": d_state}
        return {name: g / batch for name, g in grads.items()}

    def fit(self, chars: np.ndarray, gold: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02) -> CharTagger:
        """Adam over shuffled batches of equally long texts; both arrays are (time, texts)."""
        rng, step = np.random.default_rng(3), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = epochs * -(-chars.shape[1] // batch)
        for _ in range(epochs):
            order = rng.permutation(chars.shape[1])
            for at in range(0, len(order), batch):
                some, step = order[at : at + batch], step + 1
                for k, g in self.gradients(chars[:, some], gold[:, some]).items():
                    g = np.clip(g, -5, 5)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= rate * (1 - 0.9 * step / steps) * move
        return self
