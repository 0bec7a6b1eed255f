"""A small gated recurrent language model in numpy.

The vocabulary is cut into equal classes, so predicting a token means choosing
a class and then a token within it, instead of weighing the whole vocabulary.
Training runs truncated backpropagation over windows of parallel token streams;
the state is carried from window to window.  Scoring does the same, so a
document of any length is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]
WINDOW = 16
STREAMS = 64


def new_weights(frequencies: np.ndarray, n_classes: int, hidden: int = 32, seed: int = 7) -> Weights:
    """Start weights; the biases give each token the share ``frequencies`` says (a multiple of ``n_classes`` entries)."""
    rng, n = np.random.default_rng(seed), len(frequencies)
    share = ((frequencies + 0.5) / (frequencies + 0.5).sum()).reshape(n_classes, -1)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {
        "input": draw(n, 3 * hidden, scale=0.1),
        "recur": draw(hidden, 3 * hidden, scale=hidden**-0.5),
        "class": draw(hidden, n_classes, scale=0.01),
        "class_bias": np.log(share.sum(axis=1)).astype(np.float32),
        "word": draw(n_classes, hidden, n // n_classes, scale=0.01),
        "word_bias": np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(w: Weights, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """One token further, ``given`` its row of input weights: the new state, and what its gradient needs."""
    n = state.shape[1]
    kept = state @ w["recur"]
    gates = _sigmoid(given[:, : 2 * n] + kept[:, : 2 * n])
    hold, reset = gates[:, :n], gates[:, n:]
    fresh = np.tanh(given[:, 2 * n :] + reset * kept[:, 2 * n :])
    return fresh + hold * (state - fresh), (state, hold, reset, fresh, kept[:, 2 * n :])


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _target_logs(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log softmax at the targets alone; overwrites ``x``."""
    chosen = x[np.arange(len(x)), target]
    top = x.max()
    np.exp(np.subtract(x, top, out=x), out=x)
    return chosen - top - np.log(x @ np.ones(x.shape[1], x.dtype) + 1e-30)


def _outputs(w: Weights, states: np.ndarray, targets: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each target, and the gradient of their sum by the states."""
    size = w["word"].shape[2]
    of, within = np.divmod(targets, size)
    back = None
    if grads is None:
        out = _target_logs(states @ w["class"] + w["class_bias"], of)
    else:
        rows = np.arange(len(targets))
        logs = _log_softmax(states @ w["class"] + w["class_bias"])
        out = logs[rows, of]
        error = -np.exp(logs)
        error[rows, of] += 1
        grads["class"] += states.T @ error
        grads["class_bias"] += error.sum(axis=0)
        back = error @ w["class"].T
    order = np.argsort(of, kind="stable")
    ends = np.searchsorted(of[order], np.arange(len(w["word"]) + 1))
    classes = [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends))]
    if grads is None:
        for c, part in classes:
            at = order[part]
            out[at] += _target_logs(states[at] @ w["word"][c] + w["word_bias"][c], within[at])
        return out, None
    states, within = states[order], within[order]
    logs = w["word_bias"][of[order]]
    for c, part in classes:
        logs[part] += states[part] @ w["word"][c]
    logs = _log_softmax(logs)
    out[order] += logs[rows, within]
    error = -np.exp(logs)
    error[rows, within] += 1
    more = np.empty_like(states)
    for c, part in classes:
        grads["word"][c] = states[part].T @ error[part]
        grads["word_bias"][c] = error[part].sum(axis=0)
        more[part] = error[part] @ w["word"][c].T
    back[order] += more
    return out, back


def _backward(w: Weights, tokens: np.ndarray, steps: list[tuple], back: np.ndarray, grads: Weights) -> np.ndarray:
    """Adds the gradients of the recurrent part; those of the input weights are for the tokens returned."""
    state, hold, reset, fresh, kept = (np.stack(x) for x in zip(*steps))
    d_fresh = (1 - hold) * (1 - fresh * fresh)
    d_gates = [(state - fresh) * hold * (1 - hold), d_fresh * kept * reset * (1 - reset)]
    d_kept = np.stack([*d_gates, d_fresh * reset], axis=2)
    later, totals, recur = np.zeros_like(back[0]), np.empty_like(back), w["recur"].T.copy()
    for i in reversed(range(len(steps))):
        totals[i] = back[i] + later
        d_kept[i] *= totals[i][:, None]
        later = totals[i] * hold[i] + d_kept[i].reshape(len(later), -1) @ recur
    width = w["recur"].shape[1]
    grads["recur"] += state.reshape(-1, state.shape[2]).T @ d_kept.reshape(-1, width)
    d_kept[:, :, 2] = totals * d_fresh
    order = np.argsort(tokens, axis=None, kind="stable")
    found, first = np.unique(tokens.ravel()[order], return_index=True)
    grads["input"] = np.add.reduceat(d_kept.reshape(-1, width)[order], first)
    return found


def train(w: Weights, tokens: np.ndarray, start: int, rate: float = 0.1, passes: int = 1) -> Weights:
    """Weights after learning a sequence of documents; ``start`` is the token that ends each of them.

    The sequence is cut into equally long streams; its first tokens follow the last ones where a stream would be short.
    """
    w = {k: v.copy() for k, v in w.items()}
    if not len(tokens):
        return w
    streams = min(STREAMS, max(1, len(tokens) // (2 * WINDOW)))
    length = -(-len(tokens) // streams)
    targets = np.resize(tokens, (streams, length)).T
    inputs = np.concatenate([np.full((1, streams), start, tokens.dtype), targets[:-1]])
    squares = {k: np.full_like(v, 1e-2) for k, v in w.items()}
    for _ in range(passes):
        state = np.zeros((streams, w["recur"].shape[0]), np.float32)
        for at in range(0, length, WINDOW):
            given, steps, states = inputs[at : at + WINDOW], [], []
            for row in w["input"][given]:
                state, step = _step(w, row, state)
                steps.append(step)
                states.append(state)
            grads = {k: np.zeros_like(v) for k, v in w.items() if k != "input"}
            _, back = _outputs(w, np.concatenate(states), targets[at : at + WINDOW].ravel(), grads)
            found = _backward(w, given, steps, back.reshape(len(steps), streams, -1), grads)
            for k, grad in grads.items():
                rows = found if k == "input" else slice(None)
                grad /= streams
                squares[k][rows] += grad * grad
                w[k][rows] += rate * grad / np.sqrt(squares[k][rows])
            state = np.where((given[-1] == start)[:, None], 0, state).astype(np.float32)
    return w


def score(w: Weights, documents: list[np.ndarray], start: int, together: int = 512) -> np.ndarray:
    """Natural log probability of each whole document, which includes its last token."""
    out = np.zeros(len(documents))
    lengths = np.array([len(d) for d in documents], np.int64)
    order = np.argsort(-lengths, kind="stable")
    for first in range(0, len(order), together):
        chosen = order[first : first + together]
        state = np.zeros((len(chosen), w["recur"].shape[0]), np.float32)
        previous = np.full(len(chosen), start, np.int64)
        for at in range(0, lengths[chosen[0]], WINDOW):
            block = np.zeros((WINDOW, len(chosen)), np.int64)
            active = [int(n) for n in np.searchsorted(-lengths[chosen], -np.arange(at, at + WINDOW), side="left")]
            for i in range(active[0]):
                part = documents[chosen[i]][at : at + WINDOW]
                block[: len(part), i] = part
            states, targets = [], []
            for n, row in zip(active, block):
                if not n:
                    break
                state, _ = _step(w, w["input"][previous[:n]], state[:n])
                previous = row
                states.append(state)
                targets.append(row[:n])
            logs, _ = _outputs(w, np.concatenate(states), np.concatenate(targets))
            owners = np.concatenate([np.arange(len(t)) for t in targets])
            out[chosen] += np.bincount(owners, logs, len(chosen))
    return out


def blocks(w: Weights, size: int = 4096) -> Iterator[tuple[int, np.ndarray]]:
    """All weights as numbered blocks, for averaging them in parts."""
    flat = np.concatenate([w[k].ravel() for k in sorted(w)])
    for i in range(0, len(flat), size):
        yield i // size, flat[i : i + size]


def from_blocks(like: Weights, parts: list[np.ndarray]) -> Weights:
    flat, at, out = np.concatenate(parts).astype(np.float32), 0, {}
    for k in sorted(like):
        out[k] = flat[at : at + like[k].size].reshape(like[k].shape)
        at += like[k].size
    return out
