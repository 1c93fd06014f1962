from tessera.plans import popularity as Po


def test_lasso_grid_shape(spark, root):
    rows = Po.popularity_lasso_grid(spark, root, penalties=(0.1, 1.0), vocab_sizes=(50, 200), folds=3).collect()
    assert len(rows) == 4 and all(r.n == 3 and r.mean_rmse > 0 for r in rows)
