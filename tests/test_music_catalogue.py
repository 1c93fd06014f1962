import math

import numpy as np
import pytest

from tessera.plans import catalogue as C
from tessera.plans import music as M
from tests.compare import assert_same, duck

ORACLE = [
    (C.title_growth_by_year, C.TITLE_GROWTH_BY_YEAR_SQL),
    (C.country_top_cast, C.COUNTRY_TOP_CAST_SQL),
    (M.artist_release_history, M.ARTIST_RELEASE_HISTORY_SQL),
    (C.description_word_counts, C.DESCRIPTION_WORD_COUNTS_SQL),
    (C.title_country_genre_pairs, C.TITLE_COUNTRY_GENRE_PAIRS_SQL),
    (C.title_duration_minutes, C.TITLE_DURATION_MINUTES_SQL),
    (C.title_cardinality, C.TITLE_CARDINALITY_SQL),
    (M.track_artist_enrich, M.TRACK_ARTIST_ENRICH_SQL),
    (M.unknown_artist_ids, M.UNKNOWN_ARTIST_IDS_SQL),
    (M.artist_count_of_counts, M.ARTIST_COUNT_OF_COUNTS_SQL),
    (M.artist_genre_counts, M.ARTIST_GENRE_COUNTS_SQL),
    (M.track_decade_popularity, M.TRACK_DECADE_POPULARITY_SQL),
    (M.track_popularity_rank, M.TRACK_POPULARITY_RANK_SQL),
    (M.top_tracks_per_year, M.TOP_TRACKS_PER_YEAR_SQL),
    (M.track_feature_top_pairs, M.TRACK_FEATURE_TOP_PAIRS_SQL),
    (M.track_spearman_matrix, M.TRACK_SPEARMAN_MATRIX_SQL),
    (M.popularity_year_smooth, M.POPULARITY_YEAR_SMOOTH_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), root, sql)


def test_word_contrast_shape(spark, root):
    rows = C.title_word_contrast(spark, root).collect()
    assert len(rows) <= 10 and len({r.word for r in rows}) == len(rows)
    assert all(r.n_a > 5 and r.n_b > 5 for r in rows)


def test_loess_matches_numpy(spark, root):
    out = sorted(M.popularity_loess(spark, root).collect(), key=lambda r: r.point)
    _, rows = duck(root, "SELECT release_year::DOUBLE, popularity::DOUBLE FROM tracks WHERE popularity IS NOT NULL")
    x = np.array([r[0] for r in rows]); y = np.array([r[1] for r in rows])
    n = len(x); m = math.ceil(0.75 * n)
    for r in out[::9]:
        dist = np.abs(x - r.x)
        d = np.sort(dist)[m - 1]
        w = np.where(dist < d, (1 - (dist / d) ** 3) ** 3, 0.0) if d > 0 else (dist == 0).astype(float)
        X = np.stack([np.ones(n), x - r.x, (x - r.x) ** 2], 1)
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y))
        assert math.isclose(r.fit, beta[0], rel_tol=1e-6, abs_tol=1e-6)
