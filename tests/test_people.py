import math

import numpy as np
import pytest

from tessera.plans import passengers as Pa
from tessera.plans import rentals as Re
from tests.compare import assert_same, duck

ORACLE = [
    (Pa.cabin_fill_by_ticket, Pa.CABIN_FILL_BY_TICKET_SQL),
    (Pa.age_class_impute, Pa.AGE_CLASS_IMPUTE_SQL),
    (Pa.passenger_title_extract, Pa.PASSENGER_TITLE_EXTRACT_SQL),
    (Pa.survival_rate_by_feature, Pa.SURVIVAL_RATE_BY_FEATURE_SQL),
    (Pa.passenger_auc_screen, Pa.PASSENGER_AUC_SCREEN_SQL),
    (Re.price_histogram, Re.PRICE_HISTOGRAM_SQL),
    (Re.price_boxplot_by_group, Re.PRICE_BOXPLOT_BY_GROUP_SQL),
    (Re.neighbourhood_lump_weighted, Re.NEIGHBOURHOOD_LUMP_WEIGHTED_SQL),
    (Re.neighbourhood_price_order, Re.NEIGHBOURHOOD_PRICE_ORDER_SQL),
    (Re.host_mode_neighbourhood, Re.HOST_MODE_NEIGHBOURHOOD_SQL),
    (Re.listing_review_recency, Re.LISTING_REVIEW_RECENCY_SQL),
    (Re.listing_centroid_distance, Re.LISTING_CENTROID_DISTANCE_SQL),
    (Re.listing_knn_room_share, Re.LISTING_KNN_ROOM_SHARE_SQL),
    (Re.listing_host_concentration, Re.LISTING_HOST_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), root, sql)


def test_profile_matches_numpy(spark, root):
    rows = {r.column: r for r in Re.listing_profile(spark, root).collect()}
    _, vals = duck(root, "SELECT price FROM listings WHERE price IS NOT NULL")
    v = np.array([x[0] for x in vals])
    r = rows["price"]
    assert r.type == "double" and r.min_length is None
    for q, got in zip([0, 25, 50, 75, 100], [r.p0, r.p25, r.p50, r.p75, r.p100]):
        assert math.isclose(got, np.percentile(v, q), rel_tol=1e-9)
    assert rows["name"].min_length is not None and rows["name"].mean is None
    assert rows["last_review"].p0 is not None and rows["last_review"].p25 is None


def test_sample_and_splits(spark, root):
    s1 = {r.PassengerId for r in Pa.passenger_sample(spark, root).collect()}
    s2 = {r.PassengerId for r in Pa.passenger_sample(spark.createDataFrame([], "a int").sparkSession, root).collect()}
    assert len(s1) == 1000 and s1 == s2
    split = Pa.survival_split_stratified(spark, root).toPandas()
    lab = Pa.labelled(spark, root).select("PassengerId", "Survived").toPandas().merge(split, on="PassengerId")
    for _, g in lab.groupby("Survived"):
        assert g.is_train.sum() == math.floor(len(g) * 0.75)
    folds = Re.listing_kfold(spark, root).toPandas()
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 10 and folds.id.is_unique


def test_fare_density_matches_numpy(spark, root):
    out = Pa.fare_density(spark, root).toPandas()
    _, rows = duck(root, "SELECT Pclass, Fare FROM passengers WHERE Fare IS NOT NULL")
    for cls in sorted(out.Pclass.unique()):
        f = np.array([r[1] for r in rows if r[0] == cls])
        sd = f.std(ddof=1)
        iqr = np.percentile(f, 75) - np.percentile(f, 25)
        h = 0.9 * (min(sd, iqr / 1.34) if iqr > 0 else sd) * len(f) ** -0.2
        g = out[out.Pclass == cls].sort_values("point")
        assert len(g) == 512
        x = g.x.values
        dens = np.exp(-0.5 * ((x[:, None] - f[None]) / h) ** 2).sum(1) / (len(f) * h * math.sqrt(2 * math.pi))
        assert np.max(np.abs(dens - g.density.values)) <= 1e-4 * dens.max()


def test_age_anova_terms(spark, root):
    rows = {r.term: r for r in Pa.age_sex_class_anova(spark, root).collect()}
    assert set(rows) == {"Sex", "Pclass", "Sex:Pclass", "Residuals"}
    _, ages = duck(root, "SELECT Age FROM passengers WHERE Age IS NOT NULL")
    a = np.array([x[0] for x in ages])
    total = ((a - a.mean()) ** 2).sum()
    assert math.isclose(sum(r.sum_sq for r in rows.values()), total, rel_tol=1e-8)
    assert rows["Residuals"].df == len(a) - 6
