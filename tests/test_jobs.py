"""End-to-end jobs write per-batch outputs that equal the queries and survive reruns."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from hydrant.plans import  loads


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_whole_delivery_jobs_agree_with_single_steps(spark, sf0001):
    from hydrant.plans import delivery

    loaded = delivery.import_full_delivery(spark, sf0001).cache()
    for ft, single in (("NODE", loads.import_node_batch), ("ARC", loads.import_arc_batch), ("CONNEC", loads.import_connec_batch)):
        assert loaded.filter(F.col("feature_type") == ft).count() == single(spark, sf0001).count()
    result = {r.feature_type: r["count"] for r in delivery.delete_and_reimport(spark, sf0001).groupBy("feature_type").count().collect()}
    for r in delivery.exploitation_reimport_counts(spark, sf0001).collect():
        assert r.n_before == r.n_deleted + r.n_after_delete and r.n_deleted > 0
        assert r.n_after_import == result[r.feature_type]
