"""Nearest rows and the track recommendations against all pairs."""

import numpy as np
import pytest
from tessera.plans import music as M
from tests.compare import duck


def all_pairs(keys, vectors, k):
    """``key: [(other, distance), ...]`` by comparing every pair."""
    out = {}
    for key, v in zip(keys, vectors):
        distances = np.sqrt(((vectors - v) ** 2).sum(1))
        out[key] = [(o, d) for d, o in sorted(zip(distances.tolist(), keys)) if o != key][:k]
    return out


def lists(df, other):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r[0], r["rank"])):
        out.setdefault(r[0], []).append((r[other], r["distance"]))
        assert r["rank"] == len(out[r[0]])
    return out


def test_similar_tracks_equal_all_pairs(spark, root):
    _, rows = duck(root, f"SELECT id, {', '.join(M.SOUND)} FROM tracks WHERE " + " AND ".join(f"isfinite({c})" for c in M.SOUND))
    keys, x = [r[0] for r in rows], np.array([r[1:] for r in rows], dtype=float)
    got, expected = lists(M.track_similar_tracks(spark, root), "similar_id"), all_pairs(keys, x / x.std(0), 10)
    assert got.keys() == expected.keys()
    for key, near in expected.items():
        assert np.allclose([d for _, d in got[key]], [d for _, d in near], atol=1e-9)
    assert np.mean([len({o for o, _ in got[a]} & {o for o, _ in b}) / 10 for a, b in expected.items()]) > 0.999
