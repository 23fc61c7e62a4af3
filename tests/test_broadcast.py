"""One-row totals on every row."""

from __future__ import annotations

from tessera.operators.broadcast import with_scalars


def test_with_scalars_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (2, 4.0)], "k int, v double")
    out = with_scalars(df, df.agg({"v": "sum"}).withColumnRenamed("sum(v)", "total"))
    rows = sorted(out.collect(), key=lambda r: (r.k, r.v is None, r.v))
    assert [(r.k, r.v, r.total) for r in rows] == [(1, 2.0, 6.0), (2, 4.0, 6.0), (2, None, 6.0)]
