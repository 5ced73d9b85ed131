"""A gated recurrent network over word units, with a class-factored softmax.

Units are numbered; every unit belongs to one class.  The probability of a unit is
that of its class times its own among the members of the class, so a step looks at
the classes and one class's members instead of all units.  Numpy only.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


class Network:
    """Weights are slices of one flat vector, which can be averaged and sent around.

    ``classes`` holds the class of each unit; ``end`` is the unit that ends a text
    and, as input, starts one.
    """

    def __init__(self, classes: np.ndarray, end: int, width: int = 24,
                 weights: np.ndarray | None = None):
        self.classes, self.end, self.width = classes, end, width
        self.members = [np.flatnonzero(classes == c) for c in range(classes.max() + 1)]
        self.place = np.zeros(len(classes), int)
        for units in self.members:
            self.place[units] = np.arange(len(units))
        shapes = {"inputs": (len(classes), 3 * width), "gates": (width, 2 * width),
                  "state": (width, width), "class_out": (width, len(self.members)),
                  "class_bias": (len(self.members),), "unit_out": (len(classes), width),
                  "unit_bias": (len(classes),)}
        size = sum(int(np.prod(s)) for s in shapes.values())
        self.weights = np.zeros(size, np.float32) if weights is None else weights.copy()
        self.parts, at = {}, 0
        for name, shape in shapes.items():
            self.parts[name] = (slice(at, at + int(np.prod(shape))), shape)
            at += int(np.prod(shape))

    def __getitem__(self, name: str) -> np.ndarray:
        where, shape = self.parts[name]
        return self.weights[where].reshape(shape)

    def start(self, unit_counts: np.ndarray, seed: int = 1) -> Network:
        """Random recurrent weights; biases that reproduce the frequencies of the units."""
        random = np.random.default_rng(seed)
        for name in ("inputs", "gates", "state"):
            self[name][:] = random.normal(0, 0.2, self[name].shape)
        counts = unit_counts + 1.0
        self["class_bias"][:] = np.log(np.bincount(self.classes, counts) / counts.sum())
        self["unit_bias"][:] = np.log(counts)
        return self

    def step(self, state: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, ...]:
        """One input per row: the new state, and what backpropagation needs of it."""
        width, inputs = self.width, self["inputs"][units]
        gates = _sigmoid(inputs[:, :2 * width] + state @ self["gates"])
        update, reset = gates[:, :width], gates[:, width:]
        new = np.tanh(inputs[:, 2 * width:] + (reset * state) @ self["state"])
        return state + update * (new - state), update, reset, new

    def log_probabilities(self, states: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Natural log probability of each row's unit after its state."""
        of = self.classes[units]
        rows = np.arange(len(units))
        total = _log_softmax(states @ self["class_out"] + self["class_bias"])[rows, of]
        for c in np.unique(of):
            members = self.members[c]
            if len(members) > 1:
                at = np.flatnonzero(of == c)
                inner = _log_softmax(states[at] @ self["unit_out"][members].T
                                     + self["unit_bias"][members])
                total[at] += inner[np.arange(len(at)), self.place[units[at]]]
        return total

    def score(self, texts: list[np.ndarray], window: int = 32) -> np.ndarray:
        """Log probability of each whole text (units with the end), read side by side in
        windows; the state of every text is carried from window to window."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        sizes = lengths[order]
        flat = np.concatenate([texts[i] for i in order])
        starts = np.cumsum(sizes) - sizes
        total = np.zeros(len(texts))
        state = np.zeros((len(texts), self.width), np.float32)
        for begin in range(0, int(sizes[0]), window):
            alive = int(np.searchsorted(-sizes, -begin, "left"))
            steps = np.arange(begin, min(begin + window, int(sizes[0])))
            inside = steps < sizes[:alive, None]
            at = starts[:alive, None] + np.minimum(steps, sizes[:alive, None] - 1)
            before = np.where(steps == 0, self.end, flat[np.maximum(at - 1, 0)])
            state, states = state[:alive], []
            for column in before.T:
                state = self.step(state, column)[0]
                states.append(state)
            found = self.log_probabilities(np.stack(states, axis=1)[inside], flat[at][inside])
            total[order[:alive]] += np.bincount(np.nonzero(inside)[0], found, alive)
        return total

    def train(self, units: np.ndarray, streams: int = 32, window: int = 20,
              rate: float = 0.1) -> Network:
        """One pass over a sequence of texts by truncated backpropagation through time.

        The sequence is read as parallel streams.  Gradients stop at the window's
        start; the state goes on, and is cleared where a text begins.
        """
        streams = max(1, min(streams, len(units) // (8 * window)))
        length = len(units) // streams
        table = units[:streams * length].reshape(streams, length).T
        state = np.zeros((streams, self.width), np.float32)
        squares = np.full(len(self.weights), 1e-6, np.float32)
        previous = np.full(streams, self.end)
        for begin in range(0, length, window):
            targets = table[begin:begin + window]
            inputs = np.vstack([previous, targets[:-1]])
            previous = targets[-1]
            state, gradient = self._gradient(state, inputs, targets)
            squares += gradient * gradient
            self.weights -= rate * gradient / np.sqrt(squares)
        return self

    def _gradient(self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
        """State after a window, and the gradient of its mean negative log probability."""
        width, trace, states = self.width, [], []
        for units in inputs:
            state = state * (units != self.end)[:, None]
            old = state
            state, *gates = self.step(old, units)
            trace.append((units, old, *gates))
            states.append(state)
        back = Network(self.classes, self.end, width)
        errors = self._output_gradient(np.concatenate(states), targets.ravel(), back)
        errors = errors.reshape(len(inputs), -1, width)
        carried = np.zeros_like(state)
        for (units, old, update, reset, new), error in zip(reversed(trace), errors[::-1]):
            error = error + carried
            d_new = error * update * (1 - new * new)
            d_held = d_new @ self["state"].T
            d_gates = np.hstack([error * (new - old) * update * (1 - update),
                                 d_held * old * reset * (1 - reset)])
            back["state"][:] += (reset * old).T @ d_new
            back["gates"][:] += old.T @ d_gates
            np.add.at(back["inputs"], units, np.hstack([d_gates, d_new]))
            carried = error * (1 - update) + d_held * reset + d_gates @ self["gates"].T
            carried *= (units != self.end)[:, None]
        return state, back.weights

    def _output_gradient(self, states: np.ndarray, units: np.ndarray, back: Network) -> np.ndarray:
        of, share = self.classes[units], np.float32(1 / len(units))
        error = np.exp(_log_softmax(states @ self["class_out"] + self["class_bias"]))
        error[np.arange(len(units)), of] -= 1
        error *= share
        back["class_out"][:] = states.T @ error
        back["class_bias"][:] = error.sum(axis=0)
        total = error @ self["class_out"].T
        for c in np.unique(of):
            members = self.members[c]
            if len(members) > 1:
                at = np.flatnonzero(of == c)
                inner = np.exp(_log_softmax(states[at] @ self["unit_out"][members].T
                                            + self["unit_bias"][members]))
                inner[np.arange(len(at)), self.place[units[at]]] -= 1
                inner *= share
                back["unit_out"][members] = inner.T @ states[at]
                back["unit_bias"][members] = inner.sum(axis=0)
                total[at] += inner @ self["unit_out"][members]
        return total
