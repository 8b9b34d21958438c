"""k-means segments form a converged clustering of the standardized RFM features."""

import numpy as np

from tillroll.operators import segments
from tillroll.plans import analytics_jobs


def test_converged_clustering(spark, sf001):
    rfm = analytics_jobs._known_rfm(spark, sf001)
    out = analytics_jobs.rfm_kmeans_segments(spark, sf001).toPandas()
    feats = segments.rfm_features(rfm).toPandas().set_index("CustomerID")
    assert len(out) == len(feats) and set(out["segment"]) == {0, 1, 2, 3}
    cents = out.groupby("segment")[["c1", "c2", "c3"]].first()
    x = feats.loc[out["CustomerID"], ["f1", "f2", "f3"]].to_numpy()
    for seg, c in cents.iterrows():
        members = x[(out["segment"] == seg).to_numpy()]
        assert np.allclose(members.mean(axis=0), c.to_numpy(), atol=1e-6)
    d = ((x[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), cents.index.get_indexer(out["segment"])]
    assert np.all(own <= d.min(axis=1) + 1e-9)
