"""A small gated recurrent network in numpy: the next word's class, then the word inside its class."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Frequent words fill classes of this size; other words fall into kinds, which are classes of their own.
CLASSES, WORDS, KINDS = 32, 32, 20
FREQUENT = CLASSES * WORDS
#: The frequent word that stands for the end of a text.
END = 0
HIDDEN, WINDOW, LANES = 16, 32, 256
STEP_TOKENS = 2048

Parameters = dict[str, np.ndarray]


def start_parameters(word_counts: np.ndarray, kind_counts: np.ndarray) -> Parameters:
    """Small random weights, and biases that make the untrained network a unigram model."""
    rng = np.random.default_rng(1)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape)

    masses = np.concatenate([word_counts.reshape(CLASSES, WORDS).sum(axis=1), kind_counts])
    made = {
        "input": small(FREQUENT + KINDS, 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "classes": small(HIDDEN, CLASSES + KINDS),
        "class_bias": np.log(masses + 0.5),
        "words": small(CLASSES, HIDDEN, WORDS),
        "word_bias": np.log(word_counts.reshape(CLASSES, WORDS) + 0.5),
    }
    return {k: v.astype(np.float32) for k, v in made.items()}


def flatten(parameters: Parameters) -> np.ndarray:
    return np.concatenate([v.ravel() for v in parameters.values()])


def unflatten(values: np.ndarray, like: Parameters) -> Parameters:
    ends = np.cumsum([v.size for v in like.values()])[:-1]
    return {k: x.reshape(v.shape).astype(np.float32) for (k, v), x in zip(like.items(), np.split(values, ends), strict=True)}


def _lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line texts up in lanes of about equal length, longest lane first: tokens, their texts, and lengths."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lanes: list[list[int]] = [[] for _ in range(min(LANES, len(texts)))]
    sizes = np.zeros(len(lanes), np.int64)
    for i in order:
        lane = int(sizes.argmin())
        lanes[lane].append(i)
        sizes[lane] += len(texts[i])
    by_size = np.argsort(-sizes, kind="stable")
    tokens, owners = (np.zeros((int(sizes.max()), len(lanes)), np.int32) for _ in range(2))
    for column, lane in enumerate(by_size.tolist()):
        tokens[: sizes[lane], column] = np.concatenate([texts[i] for i in lanes[lane]])
        owners[: sizes[lane], column] = np.repeat(lanes[lane], [len(texts[i]) for i in lanes[lane]])
    return tokens, owners, sizes[by_size]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _outputs(p: Parameters, states: np.ndarray, targets: np.ndarray, gradient: Parameters | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of the targets; with ``gradient``, adds to it and returns the states' share of the loss."""
    classes = np.where(targets < FREQUENT, targets // WORDS, targets - FREQUENT + CLASSES)
    rows = np.arange(len(targets))
    logs = _log_softmax(states @ p["classes"] + p["class_bias"])
    found = logs[rows, classes]
    back = None
    if gradient is not None:
        error = np.exp(logs)
        error[rows, classes] -= 1
        gradient["classes"] += states.T @ error
        gradient["class_bias"] += error.sum(axis=0)
        back = error @ p["classes"].T
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        own = order[edges[c] : edges[c + 1]]
        if not len(own):
            continue
        inside, picked = _log_softmax(states[own] @ p["words"][c] + p["word_bias"][c]), targets[own] % WORDS
        found[own] += inside[np.arange(len(own)), picked]
        if gradient is not None:
            error = np.exp(inside)
            error[np.arange(len(own)), picked] -= 1
            gradient["words"][c] += states[own].T @ error
            gradient["word_bias"][c] += error.sum(axis=0)
            back[own] += error @ p["words"][c].T
    return found, back


def run(p: Parameters, texts: list[np.ndarray], learn: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, Parameters | None]]:
    """Read texts window by window; yields the texts' numbers, log-probabilities of their tokens, and a gradient.

    Every text ends with ``END``.  The state goes on from window to window and
    starts anew only after an ``END``, so a text of any length is read as a whole.
    Gradients reach back to the start of the window.
    """
    tokens, owners, sizes = _lanes(texts)
    h, last = np.zeros((len(sizes), HIDDEN), np.float32), np.full(len(sizes), END)
    for start in range(0, len(tokens), WINDOW):
        steps = []
        for t in range(start, min(start + WINDOW, len(tokens))):
            n = int(np.searchsorted(-sizes, -t, side="left"))
            x = last[:n]
            old = np.where((x == END)[:, None], np.float32(0), h[:n])
            given, kept = p["input"][x], old @ p["state"]
            gates = 1 / (1 + np.exp(-(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])))
            new = np.tanh(given[:, 2 * HIDDEN :] + gates[:, HIDDEN:] * kept[:, 2 * HIDDEN :])
            h = old + gates[:, :HIDDEN] * (new - old)
            steps.append((x, old, kept[:, 2 * HIDDEN :], gates, new, h))
            last = tokens[t, :n]
        counts = [len(s[0]) for s in steps]
        places = range(start, start + len(steps))
        targets = np.concatenate([tokens[t, :n] for t, n in zip(places, counts, strict=True)])
        texts_of = np.concatenate([owners[t, :n] for t, n in zip(places, counts, strict=True)])
        gradient = {k: np.zeros_like(v) for k, v in p.items()} if learn else None
        found, back = _outputs(p, np.concatenate([s[5] for s in steps]), targets, gradient)
        if learn:
            _backward(p, steps, np.split(back, np.cumsum(counts)[:-1]), gradient)
        yield texts_of, found, gradient


def _backward(p: Parameters, steps: list[tuple], back: list[np.ndarray], gradient: Parameters) -> None:
    carried, inputs = np.zeros((0, HIDDEN), np.float32), []
    for (x, old, kept, gates, new, _), error in zip(reversed(steps), reversed(back), strict=True):
        error = error.copy()
        error[: len(carried)] += carried
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        to_new = error * update * (1 - new * new)
        to_gates = np.hstack([error * (new - old), to_new * kept]) * gates * (1 - gates)
        to_state = np.hstack([to_gates, to_new * reset])
        gradient["state"] += old.T @ to_state
        carried = np.where((x == END)[:, None], np.float32(0), error * (1 - update) + to_state @ p["state"].T)
        inputs.append((x, np.hstack([to_gates, to_new])))
    x, change = (np.concatenate(c) for c in zip(*inputs, strict=True))
    order = np.argsort(x, kind="stable")
    words, firsts = np.unique(x[order], return_index=True)
    gradient["input"][words] += np.add.reduceat(change[order], firsts, axis=0)


class Adam:
    """Gradient steps scaled by running means of the gradient and its square, one for every ``STEP_TOKENS`` tokens or more."""

    def __init__(self, p: Parameters, rate: float = 0.01):
        self.p, self.rate, self.t, self.tokens = p, rate, 0, 0
        self.mean, self.square, self.sum = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(3))

    def add(self, gradient: Parameters, tokens: int) -> None:
        self.tokens += tokens
        for k, g in gradient.items():
            self.sum[k] += g
        if self.tokens >= STEP_TOKENS:
            self._step()

    def _step(self) -> None:
        self.t += 1
        scale = self.rate * np.sqrt(1 - 0.99**self.t) / (1 - 0.9**self.t)
        for k, g in self.sum.items():
            g /= self.tokens
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.p[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-6)
            g[...] = 0
        self.tokens = 0


def train(texts: list[np.ndarray], steps: Adam) -> None:
    """Read texts once and fit the parameters that ``steps`` holds."""
    for owners, _, gradient in run(steps.p, texts, learn=True):
        steps.add(gradient, len(owners))
