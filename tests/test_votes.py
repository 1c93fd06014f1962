import numpy as np
import pytest

from tessera.plans import votes as V
from tests.compare import assert_same, duck

ORACLE = [
    (V.vote_rate_by_issue, V.VOTE_RATE_BY_ISSUE_SQL),
    (V.issue_rate_grand_total, V.ISSUE_RATE_GRAND_TOTAL_SQL),
    (V.country_yes_index, V.COUNTRY_YES_INDEX_SQL),
    (V.country_yes_change, V.COUNTRY_YES_CHANGE_SQL),
    (V.country_modal_vote, V.COUNTRY_MODAL_VOTE_SQL),
    (V.vote_word_yes_rate, V.VOTE_WORD_YES_RATE_SQL),
    (V.importance_word_log_odds, V.IMPORTANCE_WORD_LOG_ODDS_SQL),
    (V.country_agreement_by_issue, V.COUNTRY_AGREEMENT_BY_ISSUE_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), root, sql)


def test_vote_rate_by_issue_threshold(spark, root):
    low = V.vote_rate_by_issue(spark, root, min_votes=1)
    assert low.count() >= V.vote_rate_by_issue(spark, root).count()


def test_clusters_are_stable_local_optimum(spark, root):
    out = {r.country: r.cluster for r in V.country_vote_clusters(spark, root).collect()}
    _, rows = duck(root, "SELECT DISTINCT country, rcid, vote FROM votes")
    rcids = sorted({r[1] for r in rows})
    idx = {r: i for i, r in enumerate(rcids)}
    countries = sorted(out)
    X = np.zeros((len(countries), len(rcids)))
    pos = {c: i for i, c in enumerate(countries)}
    for c, r, v in rows:
        if v == "yes":
            X[pos[c], idx[r]] = 1.0
    labels = np.array([out[c] for c in countries])
    assert set(labels) == {0, 1, 2}
    cent = np.stack([X[labels == j].mean(0) for j in range(3)])
    d = ((X[:, None, :] - cent[None]) ** 2).sum(-1)
    own = d[np.arange(len(labels)), labels]
    assert np.all(own <= d.min(1) + 1e-9)
