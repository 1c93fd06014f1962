"""Singular values and right singular vectors of a small square matrix by qd sweeps.

A Householder reduction leaves two diagonals. Differential quotient-difference
sweeps with shifts (dqds) find the squared singular values one by one without
subtracting large numbers, so small ones are as accurate as large ones.
Twisted factorisations then give each right vector directly.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right transform ``w``: ``u.T @ matrix @ w`` is upper bidiagonal."""
    a, d = matrix.astype(float), len(matrix)
    w = np.eye(d)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else None

    for i in range(d):
        if (v := mirror(a[i:, i])) is not None:
            a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < d - 2 and (v := mirror(a[i, i + 1 :])) is not None:
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            w[:, i + 1 :] -= 2 * np.outer(w[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform; the last list holds the pivots, negative if the shift is too large."""
    qs, es, pivots, d = [], [], [], q[0] - shift
    for own, after in zip(e, q[1:]):
        pivots.append(d)
        qs.append(d + own)
        ratio = after / qs[-1] if qs[-1] else 0.0
        es.append(own * ratio)
        d = d * ratio - shift
    return [*qs, d], es, [*pivots, d]


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squared singular values of an upper bidiagonal matrix, by dqds."""
    q, e, total, found = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (total + q[-1]):
            found.append(total + q.pop())
            e = e[:-1]
            continue
        half, product = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
        guess = product / (half + math.sqrt(max(half * half - product, 0.0))) if half else 0.0  # of the last 2 by 2 block
        for shift in (guess, 0.9 * guess):
            after = _sweep(q, e, shift)
            if min(after[2]) >= 0:
                break
        else:  # no value lies below the harmonic bound of the unshifted pivots
            pivots = _sweep(q, e, 0.0)[2]
            shift = 0.99 / sum(1 / p for p in pivots) if min(pivots) > 0 else 0.0
            after = _sweep(q, e, shift)
            if min(after[2]) < 0:
                shift, after = 0.0, _sweep(q, e, 0.0)
        q, e, total = after[0], after[1], total + shift
    return found


def _twisted(squares: np.ndarray, ratios: np.ndarray, value: float, used: set[int]) -> np.ndarray:
    """Unit vector of one squared value, from the twist that leaves the smallest remainder."""
    n, tiny = len(squares), EPS**2 * float(np.max(squares))
    safe = lambda x: x if abs(x) > tiny else math.copysign(tiny, x)
    down, up, s, p = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = squares[i] * ratios[i] / safe(s[i] + squares[i])
        s[i + 1] = down[i] * ratios[i] * s[i] - value
    p[-1] = squares[-1] - value
    for i in range(n - 2, -1, -1):
        part = squares[i] / safe(squares[i] * ratios[i] ** 2 + p[i + 1])
        up[i] = ratios[i] * part
        p[i] = p[i + 1] * part - value
    order = np.argsort(np.abs(s + p + value), kind="stable")
    twist = next((int(i) for i in order if int(i) not in used), int(order[0]))
    used.add(twist)
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and their unit right vectors as columns.

    Values no larger than rounding noise are left out, so a matrix of lower
    rank gives fewer vectors.
    """
    diagonal, above, w = bidiagonal(matrix)
    top, d = float(np.max(np.abs(matrix), initial=0.0)), len(matrix)
    if not top:
        return np.empty(0), np.empty((d, 0))
    diagonal = np.where(np.abs(diagonal) < EPS**2 * top, EPS**2 * top, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(above) <= EPS * top * 1e-3) + 1).tolist(), d]
    values, vectors = [], []
    for begin, end in zip(cuts, cuts[1:]):  # parts that share nothing are solved apart
        squares = diagonal[begin:end] ** 2
        ratios = above[begin : end - 1] / diagonal[begin : end - 1]
        own, kept, used = sorted(squared_values(diagonal[begin:end], above[begin : end - 1]), reverse=True), [], set()
        for i, value in enumerate(own):
            if i and own[i - 1] - value > 1e-6 * own[i - 1]:
                kept, used = [], set()
            z = _twisted(squares, ratios, value, used)
            for _ in range(2):  # vectors of nearly equal values are made orthogonal
                for other in kept:
                    z = z - (other @ z) * other
            z /= np.linalg.norm(z)
            kept.append(z)
            values.append(value)
            vectors.append(w[:, begin:end] @ z)
    order = [i for i in np.argsort(values, kind="stable")[::-1] if values[i] > (d * EPS * math.sqrt(max(values))) ** 2]
    return np.array(values)[order], np.array(vectors).T[:, order]
