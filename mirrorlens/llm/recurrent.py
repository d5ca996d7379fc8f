"""A gated recurrent network with a class-factored softmax, in numpy.

Words are numbered by frequency. The softmax first chooses a class of ``SIZE``
neighbouring numbers, then a word in it, so a word costs two short sums. One
more class, the last, stands for all words without a number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SIZE = 64
CLASSES = 32
RARE = SIZE * CLASSES  # the number of words without one of their own
HIDDEN = 32
WINDOW = 32
PIECE = 512  # words of a text that are learned from in one go
BLOCK = 2048  # states whose choices are weighed at once, so that they stay in the processor's cache


def initial(counts: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Small random weights; biases start at the frequencies ``counts`` (RARE + 1 of them)."""
    rng = np.random.default_rng(seed)
    share = np.log((counts + 0.5) / (counts + 0.5).sum())
    words = share[:RARE].reshape(CLASSES, SIZE)
    whole = np.logaddexp.reduce(words, axis=1)
    small = lambda *shape: rng.normal(0, 0.1, shape)
    weights = {
        "input": small(RARE + 1, 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "class": small(HIDDEN, CLASSES + 1),
        "class_bias": np.append(whole, share[RARE]),
        "word": small(CLASSES, HIDDEN, SIZE),
        "word_bias": words - whole[:, None],
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def lanes(starts: np.ndarray, n_lanes: int) -> list[np.ndarray]:
    """Texts dealt to lanes of like length, the longest lane first; each text stays whole.

    The longest text left goes to the shortest lane, so few lanes go on after
    the others: a window costs nearly as much for one lane as for many.
    """
    sizes = np.diff(starts)
    lengths = [(0, i) for i in range(min(n_lanes, len(sizes)))]
    dealt = [[] for _ in lengths]
    for text in np.argsort(-sizes, kind="stable").tolist():
        length, i = lengths[0]
        dealt[i].append(text)
        heapq.heapreplace(lengths, (length + int(sizes[text]), i))
    return [np.array(dealt[i]) for _, i in sorted(lengths, key=lambda lane: (-lane[0], lane[1]))]


def windows(words: np.ndarray, starts: np.ndarray, n_lanes: int, end: int, piece: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """(places, given, first) for each window over all lanes.

    ``places`` (steps x lanes) index ``words``, -1 once a lane is over;
    ``given`` is the word before (``end`` at the first of a text) and ``first``
    marks where the state starts anew: at each text and, with ``piece``, after
    every so many of its words, so that long texts fill several lanes. Windows
    then have WINDOW steps at most; those of whole texts get longer as lanes end.
    """
    is_start = np.zeros(len(words) + 1, bool)
    is_start[starts[:-1]] = True
    is_first = is_start.copy()
    if piece:
        is_first[:-1] |= (np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))) % piece == 0
        starts = np.append(np.flatnonzero(is_first), len(words))
    rows = [np.concatenate([np.arange(starts[i], starts[i + 1]) for i in texts]) for texts in lanes(starts, n_lanes)]
    sizes = np.array([len(r) for r in rows], np.int64)
    flat, begins = np.concatenate([*rows, [-1]]), np.cumsum(sizes) - sizes
    begin, longest = 0, max(sizes, default=0)
    while begin < longest:
        live = sizes > begin
        stop = min(longest, begin + (WINDOW if piece else WINDOW * n_lanes // int(live.sum())))
        step = np.arange(begin, stop)[:, None]
        places = flat[np.where(step < sizes[live], begins[live] + step, -1)]
        yield places, np.where(is_start[places] | (places < 1), end, words[places - 1]), is_first[places]
        begin = stop


@dataclass
class Trace:
    """What one window leaves for the way back, by step: gates, states before, and the states' part in the new state.

    The memory is kept from window to window, since asking for fresh memory
    takes as long as the sums themselves.
    """

    n_lanes: int
    kept: int = WINDOW  # steps; with 1, each step takes the place of the one before

    def __post_init__(self) -> None:
        self.states = np.empty(WINDOW * self.n_lanes * HIDDEN, np.float32)
        self.room = np.empty(5 * self.kept * self.n_lanes * HIDDEN, np.float32)

    def fit(self, steps: int, lanes: int) -> np.ndarray:
        """Room for the states of a window; the other parts get as many lanes."""
        kept = min(steps, self.kept)
        size = kept * lanes * HIDDEN
        self.gates = self.room[: 3 * size].reshape(kept, 3, lanes, HIDDEN)
        self.before, self.own = self.room[3 * size : 5 * size].reshape(2, kept, lanes, HIDDEN)
        return self.states[: steps * lanes * HIDDEN].reshape(steps, lanes, HIDDEN)


def _by_gate(state: np.ndarray) -> np.ndarray:
    """The state's weights as one matrix for each gate, so that every gate's values lie together in memory."""
    return np.ascontiguousarray(state.reshape(HIDDEN, 3, HIDDEN).swapaxes(0, 1))


def run_states(w: dict[str, np.ndarray], given: np.ndarray, first: np.ndarray, h: np.ndarray, trace: Trace) -> np.ndarray:
    """States (steps x lanes x HIDDEN) after each given word; they and ``trace`` hold until the next window."""
    inputs, state = w["input"].reshape(-1, HIDDEN), _by_gate(w["state"])
    rows = 3 * given[:, None] + np.arange(3)[:, None]
    h, out = h.copy(), trace.fit(*given.shape)
    back = np.empty((3, *h.shape), np.float32)
    for t in range(len(given)):
        before, own, gates = (x[t % trace.kept] for x in (trace.before, trace.own, trace.gates))
        before[:] = h
        before[first[t]] = 0
        np.matmul(before, state, out=back)
        own[:] = back[2]
        np.take(inputs, rows[t], axis=0, out=gates, mode="clip")
        # The first two gates are sigmoids.
        both, new = gates[:2], gates[2]
        both += back[:2]
        both *= 0.5
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        back[2] *= both[1]
        new += back[2]
        np.tanh(new, out=new)
        h = np.subtract(before, new, out=out[t])
        h *= both[0]
        h += new
    return out


def by_class(places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The steps of a window that hold a word, as flat indexes in the order of the words' classes, and those words."""
    live = np.flatnonzero(places >= 0)
    targets = words[places.ravel()[live]]
    order = np.argsort((targets // SIZE).astype(np.uint8), kind="stable")
    return live[order], targets[order]


def _choose(weights: np.ndarray, bias: np.ndarray, states: np.ndarray, chosen: np.ndarray, found: np.ndarray, slopes: tuple | None) -> None:
    """Add the natural log of each state's chance of its chosen column to ``found``.

    ``slopes`` (of the weights, the bias and the states) are added to as well.
    """
    # States lie between -1 and 1, so that small weights cannot make exp overflow.
    large = (np.abs(weights).sum(0) + np.abs(bias)).max() > 80
    for begin in range(0, len(states), BLOCK):
        rows = slice(begin, begin + BLOCK)
        at = chosen[rows], np.arange(len(chosen[rows]))
        chance = weights.T @ states[rows].T
        chance += bias[:, None]
        if large:
            chance -= chance.max(0)
        found[rows] += chance[at]
        np.exp(chance, out=chance)
        total = chance.sum(0)
        found[rows] -= np.log(total)
        if slopes:
            chance *= 1 / total
            chance[at] -= 1
            slopes[0][:] += (chance @ states[rows]).T
            slopes[1][:] += chance.sum(1)
            slopes[2][rows] += chance.T @ weights.T


def log_probabilities(
    w: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray, gradient: dict[str, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log of each target's probability (rare words: of their class), and the loss's slope at the states.

    The targets come in the order of their classes. With ``gradient`` (a dict
    to fill) the slopes of all output weights are added.
    """
    group, found, slope = targets // SIZE, np.zeros(len(targets), np.float32), None
    if gradient is not None:
        gradient |= {k: np.zeros_like(w[k]) for k in ("class", "class_bias", "word", "word_bias")}
        slope = np.zeros_like(states)
    _choose(w["class"], w["class_bias"], states, group, found, gradient and (gradient["class"], gradient["class_bias"], slope))
    ends = np.searchsorted(group, np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(ends)):
        rows = slice(ends[c], ends[c + 1])
        slopes = gradient and (gradient["word"][c], gradient["word_bias"][c], slope[rows])
        _choose(w["word"][c], w["word_bias"][c], states[rows], targets[rows] % SIZE, found[rows], slopes)
    return found, slope


def _sums(words: np.ndarray, slopes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words, and for each the sum of its rows of ``slopes``, which ``places`` (words x 3) names."""
    order = np.argsort(words.astype(np.uint16), kind="stable")
    distinct, begin, n = np.unique(words[order], return_index=True, return_counts=True)
    most = np.argsort(-n, kind="stable")
    distinct, begin, n, places = distinct[most], begin[most], n[most], places[order]
    sums = np.zeros((len(distinct), 3, HIDDEN), np.float32)
    # Frequent words are summed one by one; of the others, all first rows are added, then all second ones, and so on.
    often = int((n > 16).sum())
    for i in range(often):
        sums[i] = slopes.take(places[begin[i] : begin[i] + n[i]], axis=0).sum(0)
    for i in range(n[often] if often < len(n) else 0):
        some = slice(often, int((n > i).sum()))
        sums[some] += slopes.take(places[begin[some] + i], axis=0)
    return distinct, sums.reshape(-1, 3 * HIDDEN)


def _way_back(w: dict[str, np.ndarray], given: np.ndarray, first: np.ndarray, trace: Trace, slope: np.ndarray) -> dict:
    """Slopes of the recurrent weights, from the slopes at the states of one window; overwrites ``trace`` and ``slope``."""
    weights = _by_gate(w["state"]).swapaxes(1, 2)
    state, later = np.zeros((3, HIDDEN, HIDDEN), np.float32), np.float32(0)
    back = np.empty_like(trace.gates[0])
    for t in reversed(range(len(given))):
        (keep, use, new), h, own, d = trace.gates[t], trace.before[t], trace.own[t], slope[t]
        d += later
        later = d * keep
        d -= later
        # Each gate gives way to its slope.
        np.subtract(1, keep, out=keep)
        keep *= later
        keep *= h - new
        new *= new
        np.subtract(1, new, out=new)
        new *= d
        np.multiply(new, use, out=back[2])
        np.subtract(1, use, out=use)
        use *= own
        use *= back[2]
        back[:2] = trace.gates[t, :2]
        state += h.T @ back
        for part in back @ weights:
            later += part
        later[first[t]] = 0
    steps, n_lanes = given.shape
    places = np.arange(steps)[:, None, None] * 3 * n_lanes + np.arange(n_lanes)[:, None] + np.arange(3) * n_lanes
    return {
        "state": state.swapaxes(0, 1).reshape(HIDDEN, 3 * HIDDEN),
        "input": _sums(given.ravel(), trace.gates.reshape(-1, HIDDEN), places.reshape(-1, 3)),
    }


def train(w: dict[str, np.ndarray], memory: dict[str, np.ndarray], words: np.ndarray, starts: np.ndarray, end: int, rate: float) -> None:
    """One pass of truncated backpropagation over texts; changes ``w`` and the step memory in place.

    States are carried from window to window within PIECE words, slopes are not.
    Few words get fewer lanes, so that they still give enough steps to learn.
    """
    n_lanes = int(np.clip(len(words) // (128 * WINDOW), 32, 256))
    h, trace = np.zeros((n_lanes, HIDDEN), np.float32), Trace(n_lanes)
    for places, given, first in windows(words, starts, n_lanes, end, PIECE):
        states = run_states(w, given, first, h[: places.shape[1]], trace)
        h = states[-1].copy()
        (live, targets), gradient = by_class(places, words), {}
        _, found = log_probabilities(w, states.reshape(-1, HIDDEN)[live], targets, gradient)
        # The states are no longer needed; their slopes take their place.
        states[:] = 0
        states.reshape(-1, HIDDEN)[live] = found
        gradient |= _way_back(w, given, first, trace, states)
        for name, g in gradient.items():
            rows, g = g if isinstance(g, tuple) else (slice(None), g)
            g /= np.float32(len(live))
            past = memory[name][rows]
            past += g * g
            memory[name][rows] = past
            g *= rate
            g /= np.sqrt(past + 1e-10)
            w[name][rows] -= g


def score(w: dict[str, np.ndarray], words: np.ndarray, starts: np.ndarray, end: int, n_lanes: int = 512) -> np.ndarray:
    """Natural log probability of every word in its whole text so far."""
    out, h, trace = np.zeros(len(words)), np.zeros((n_lanes, HIDDEN), np.float32), Trace(n_lanes, kept=1)
    for places, given, first in windows(words, starts, n_lanes, end):
        states = run_states(w, given, first, h[: places.shape[1]], trace)
        h, (live, targets) = states[-1].copy(), by_class(places, words)
        out[places.ravel()[live]] = log_probabilities(w, states.reshape(-1, HIDDEN)[live], targets)[0]
    return out
