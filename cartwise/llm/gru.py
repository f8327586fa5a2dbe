"""A small gated recurrent language model in numpy with a class-factored softmax.

Symbols are numbered so that symbol s belongs to class s // width: the probability of a
symbol is that of its class times its own within the class, which costs
O(classes + width) a step instead of O(symbols).

Documents are laid end to end in lanes that advance together. The hidden state is
carried from one window to the next, and reset where a document begins, so a document
of any length is scored whole and independently of its neighbours. Training truncates
the gradient, not the state, at window borders.
"""

from __future__ import annotations

import numpy as np

F32 = np.float32
LOGIT_LIMIT = 60
#: Tokens whose class is predicted in one step.
CHUNK = 4096


def new_weights(classes: int, width: int, hidden: int, counts: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights that start as the unigram model of counts (one count per symbol)."""
    rng = np.random.default_rng(seed)
    symbols = classes * width
    by_class = (counts + 0.5).reshape(classes, width)
    return {
        # What a symbol feeds into reset gate, update gate and candidate.
        "feed": rng.normal(0, 0.3, (symbols, 3 * hidden)).astype(F32),
        "gates": rng.normal(0, hidden**-0.5, (hidden, 2 * hidden)).astype(F32),
        "state": rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(F32),
        "class_w": np.zeros((hidden, classes), F32),
        "class_b": np.log(by_class.sum(1) / by_class.sum()).astype(F32),
        "word_w": np.zeros((classes, hidden, width), F32),
        "word_b": np.log(by_class / by_class.sum(1, keepdims=True)).astype(F32),
    }


def lanes(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Documents dealt to at most `most` lanes of similar length, longest first.

    No lane is longer than needed by the longest document or an even share.
    """
    target = max(int(lengths.max()), -(-int(lengths.sum()) // most))
    open_lanes: list[list[int]] = []
    left: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # The lane filled last has room soonest; a full one is closed for good.
        if left and left[-1] >= size:
            open_lanes[-1].append(int(i))
            left[-1] -= size
        else:
            open_lanes.append([int(i)])
            left.append(target - size)
    return open_lanes


def lay_out(symbols: np.ndarray, offsets: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbol, document, first) grids of steps x lanes; document is -1 in the padding."""
    lengths = np.diff(offsets)
    rows = lanes(lengths, most)
    rows.sort(key=lambda r: -int(lengths[r].sum()))
    steps = max(int(lengths[r].sum()) for r in rows)
    grid = np.zeros((len(rows), steps), np.int32)
    doc = np.full((len(rows), steps), -1, np.int32)
    first = np.zeros((len(rows), steps), bool)
    for k, row in enumerate(rows):
        at = 0
        for i in row:
            n = int(lengths[i])
            grid[k, at : at + n] = symbols[offsets[i] : offsets[i + 1]]
            doc[k, at : at + n] = i
            if n:
                first[k, at] = True
            at += n
    return np.ascontiguousarray(grid.T), np.ascontiguousarray(doc.T), np.ascontiguousarray(first.T)


def _forward(w: dict, seen: np.ndarray, first: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """States before each step's symbol is read; and the reset gates, update gates and candidates that led to the next.

    A document's first symbol sees a state of zeros.
    """
    steps, n = seen.shape
    size = h.shape[1]
    # Gates lie one after the other, as numpy is slow on slices of short rows. A sigmoid is
    # (1 + tanh(x / 2)) / 2, and the weights of the gates are halved for it.
    feed = np.stack(np.split(w["feed"], 3, axis=1)) * np.array([0.5, 0.5, 1], F32)[:, None, None]
    mix = np.stack(np.split(w["gates"], 2, axis=1)) * F32(0.5)
    fed = feed.take(seen, axis=1)
    states = np.empty((steps + 1, n, size), F32)
    gates = np.empty((steps, 2, n, size), F32)
    cands = np.empty((steps, n, size), F32)
    states[0] = h
    begins = first.any(axis=1)
    for t in range(steps):
        prev, g, c, after = states[t], gates[t], cands[t], states[t + 1]
        if begins[t]:
            prev[first[t]] = 0
        np.matmul(prev, mix, out=g)
        g += fed[:2, t]
        np.tanh(g, out=g)
        g += 1
        g *= 0.5
        np.matmul(np.multiply(g[0], prev, out=after), w["state"], out=c)
        c += fed[2, t]
        np.tanh(c, out=c)
        np.subtract(c, prev, out=after)
        after *= g[1]
        after += prev
    return states, gates[:, 0], gates[:, 1], cands


def _chances(x: np.ndarray, at: np.ndarray, gradient: bool) -> np.ndarray:
    """Log softmax of each column at one row; with gradient, x becomes that of its negative."""
    # Logits are held below LOGIT_LIMIT, so exp() cannot overflow here.
    np.maximum(np.minimum(x, F32(LOGIT_LIMIT), out=x), F32(-LOGIT_LIMIT), out=x)
    at = at, np.arange(x.shape[1])
    chosen = x[at]
    np.exp(x, out=x)
    total = np.ones(len(x), F32) @ x
    if gradient:
        x /= total
        x[at] -= 1
    return chosen - np.log(total)


def _outputs(w: dict, h: np.ndarray, target: np.ndarray, used: np.ndarray, grads: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each target after state h; gradients if asked for.

    Both are zero where used is not set.
    """
    classes, _, width = w["word_w"].shape
    # By class, so that each class works on one slice; what is not used comes last.
    # Short integers, here and below, are sorted by radix.
    group = np.where(used, target // width, classes).astype(np.min_scalar_type(classes))
    order = np.argsort(group, kind="stable")
    h, group, word = h.take(order, axis=0), group[order], (target % width)[order]
    ends = np.searchsorted(group, np.arange(classes + 1))
    logp = np.zeros(len(target), F32)
    dh = None if grads is None else np.zeros_like(h)
    n = ends[classes]

    def add(part: slice, name: str, k, at: np.ndarray) -> None:
        own, to = h[part], w[f"{name}_w"][k]
        # A column for each token: numpy then works along the many tokens.
        x = to.T @ own.T
        x += w[f"{name}_b"][k][:, None]
        logp[part] += _chances(x, at, grads is not None)
        if grads is not None:
            grads[f"{name}_w"][k] += (x @ own).T
            grads[f"{name}_b"][k] += x.sum(1)
            dh[part] += x.T @ to.T

    # Some thousand at a time stay in the processor's cache.
    for start in range(0, n, CHUNK):
        part = slice(start, min(start + CHUNK, n))
        add(part, "class", ..., group[part])
    for c in np.flatnonzero(np.diff(ends)):
        part = slice(ends[c], ends[c + 1])
        add(part, "word", c, word[part])
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return logp[back], None if dh is None else dh.take(back, axis=0)


def score(w: dict, symbols: np.ndarray, offsets: np.ndarray, most: int = 1024, window: int = 64) -> np.ndarray:
    """Natural log probability of each whole document (symbols[offsets[i]:offsets[i + 1]])."""
    total = np.zeros(len(offsets) - 1)
    if not len(symbols):
        return total
    grid, doc, first = lay_out(symbols, offsets, most)
    h = np.zeros((grid.shape[1], len(w["state"])), F32)
    for at in range(0, len(grid), window):
        live = int((doc[at] >= 0).sum())  # lanes are sorted by length: those still running come first
        g, d, f = (x[at : at + window, :live] for x in (grid, doc, first))
        # A state is carried across the window border.
        states = _forward(w, g, f, h[:live])[0]
        used = d.ravel() >= 0
        logp, _ = _outputs(w, states[:-1].reshape(-1, states.shape[2]), g.ravel(), used, None)
        total += np.bincount(d.ravel()[used], weights=logp[used], minlength=len(total))
        h = states[-1]
    return total


def train(w: dict, symbols: np.ndarray, offsets: np.ndarray, memory: dict, rate: float = 0.02, most: int = 512, window: int = 64) -> None:
    """One pass of truncated backpropagation over the documents; changes w in place.

    memory keeps the squared gradients of the step-size rule between calls.
    """
    if not len(symbols):
        return
    grid, doc, first = lay_out(symbols, offsets, most)
    size = len(w["state"])
    h = np.zeros((grid.shape[1], size), F32)
    for at in range(0, len(grid), window):
        live = int((doc[at] >= 0).sum())
        g, d, f = (x[at : at + window, :live] for x in (grid, doc, first))
        states, resets, updates, cands = _forward(w, g, f, h[:live])
        seen, used = g.ravel(), d.ravel() >= 0
        n = int(used.sum())
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        flat = states[:-1].reshape(-1, size)
        _, dh = _outputs(w, flat, seen, used, grads)
        dh = dh.reshape(len(g), live, size)
        back = np.zeros((live, size), F32)
        # What the reset gates, the update gates and the candidates got from their sums.
        by_gate = np.empty((3, len(g), live, size), F32)
        to_reset, to_update, to_state = (np.ascontiguousarray(x.T) for x in (w["gates"][:, :size], w["gates"][:, size:], w["state"]))
        # What the loop multiplies with, for all steps at once.
        stay, prev = 1 - updates, states[:-1]
        by_cand, by_update, by_reset = updates * (1 - cands * cands), (cands - prev) * updates * stay, prev * resets * (1 - resets)
        begins = f.any(axis=1)
        for t in range(len(g) - 1, -1, -1):
            dr, dz, dc = by_gate[:, t]
            np.multiply(back, by_cand[t], out=dc)
            np.multiply(back, by_update[t], out=dz)
            drp = dc @ to_state
            np.multiply(drp, by_reset[t], out=dr)
            drp *= resets[t]
            back *= stay[t]
            back += drp
            back += dr @ to_reset
            back += dz @ to_update
            back += dh[t]
            if begins[t]:
                back[f[t]] = 0
        dr, dz, dc = by_gate.reshape(3, -1, size)
        grads["gates"] += np.hstack([flat.T @ dr, flat.T @ dz])
        grads["state"] += (resets.reshape(-1, size) * flat).T @ dc
        # Sum what each symbol fed by sorting the symbols once.
        seen = seen.astype(np.min_scalar_type(len(w["feed"])))
        order = np.argsort(seen, kind="stable")
        s = seen[order]
        starts = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
        for k, part in enumerate((dr, dz, dc)):
            grads["feed"][s[starts], k * size : (k + 1) * size] = np.add.reduceat(part.take(order, axis=0), starts)
        for k, grad in grads.items():
            grad /= n
            m = memory.setdefault(k, np.full_like(w[k], 1e-6))
            m *= 0.95
            m += 0.05 * grad * grad
            w[k] -= rate * np.clip(grad / np.sqrt(m), -3, 3)
        h = states[-1]
