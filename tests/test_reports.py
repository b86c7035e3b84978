"""The distinct-SKU estimate is within 5% of the exact count in at least 95% of groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from varejo.jobs import audits
from varejo.sources.tables import TableFolder


def test_sku_estimate_close_to_exact(spark, sf001, odd):
    for folder in (sf001, odd):
        history = TableFolder(spark, folder).read("sellout_hist")
        exact = history.groupBy("semana2_data", "uf").agg(F.countDistinct("sku_id").alias("exact"))
        est = audits.approx_distinct_skus_by_month(spark, folder)
        joined = est.join(exact, [est.semana2_data.eqNullSafe(exact.semana2_data), est.uf.eqNullSafe(exact.uf)])
        rows = joined.select("skus", "exact").collect()
        assert len(rows) == est.count() == exact.count()
        within = sum(1 for r in rows if abs(r.skus - r.exact) <= 0.05 * r.exact)
        assert within >= 0.95 * len(rows)
        assert all(r.skus == 0 for r in rows if r.exact == 0)
