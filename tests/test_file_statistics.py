"""Sums kept per file give the same model as reading everything again."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.layout import FEATURES
from delaycast.operators import cleaning, encoding
from delaycast.plans import file_statistics, ingest, modeling


def _refit(spark, folder):
    """Means, deviations, correlations and the ridge solution of all merged flights, by NumPy."""
    merged = ingest.merge_deliveries_into_history(spark, folder).drop("delivery_id")
    flights = cleaning.clean_flights(merged.where(modeling.in_range()))
    rows = flights.withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime")).select(*FEATURES, "ArrDelay").toPandas()
    x, y = rows[FEATURES].to_numpy(float), rows["ArrDelay"].to_numpy(float)
    z = x / x.std(0, ddof=1)
    centred = z - z.mean(0)
    penalty = 0.001 / y.std() * np.diag(z.var(0))
    weights = np.linalg.solve(centred.T @ centred / len(y) + penalty, centred.T @ (y - y.mean()) / len(y))
    corr = [np.corrcoef(x[:, k], y)[0, 1] for k in range(len(FEATURES))]
    out = {"intercept": (len(y), y.mean(), y.std(ddof=1), None, y.mean() - z.mean(0) @ weights)}
    return out | {c: (len(y), x[:, k].mean(), x[:, k].std(ddof=1), corr[k], weights[k]) for k, c in enumerate(FEATURES)}


def test_updates_equal_a_refit_and_read_new_files_only(spark, small_dir, tmp_path, monkeypatch):
    folder = str(tmp_path)
    for name in ("ontime_rows", "delivered_lines"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    files = spark.read.parquet(f"{small_dir}/delivered_files.parquet").orderBy("delivered_at", "delivery_id").collect()
    read = []
    sums = file_statistics.file_sums
    monkeypatch.setattr(file_statistics, "file_sums", lambda df: read.append({r[0] for r in df.select("source_file").distinct().collect()}) or sums(df))
    seen = 0
    for upto in (6, len(files), len(files)):
        manifest = spark.createDataFrame(files[:upto], spark.read.parquet(f"{small_dir}/delivered_files.parquet").schema)
        manifest.write.mode("append" if seen == 0 else "overwrite").parquet(f"{folder}/delivered_files.parquet")
        read.clear()
        found = {r.term: tuple(r)[1:] for r in file_statistics.update_delay_model_by_file(spark, folder).collect()}
        expected = _refit(spark, folder)
        assert found.keys() == expected.keys()
        for term, values in expected.items():
            assert (found[term][3] is None) == (values[3] is None)
            assert [v or 0 for v in found[term]] == pytest.approx([v or 0 for v in values], rel=1e-6, abs=1e-6)
        history = {r[0] for r in spark.read.parquet(f"{folder}/ontime_rows.parquet").select("source_file").distinct().collect()}
        names = {f.path for f in files[seen:upto]}
        assert len(read) == (2 if seen == 0 else 1 if upto > seen else 0)
        if seen == 0:
            assert read[0] == history
        elif read:
            assert 0 < len(read[0]) <= len(names) * 4 and not read[0] >= history
        seen = upto
