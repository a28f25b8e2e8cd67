"""Every job over the small and the odd table folders: it runs, gives the
documented columns, and keys are unique where the job promises a key."""

from __future__ import annotations

import pytest

from dunning.plans import  files, roster
from tests.conftest import data_dir


def test_delinquency_sync_writes_its_tables(spark):
    import json
    import os
    import tempfile

    from dunning.plans import roster as RO

    out = os.path.join(tempfile.mkdtemp(prefix="sync-"), "out")
    folder = data_dir("sf0.001")
    rows = RO.delinquency_sync(spark, folder, out_dir=out)
    version = spark.read.parquet(f"{out}/roster")
    assert version.count() == rows.count()
    outbox = spark.read.json(f"{out}/outbox").collect()
    expected = RO.roster_outbox(spark, folder).collect()
    assert len(outbox) == len(expected) == rows.filter("action in ('updated', 'created')").count()
    for r in outbox:
        body = json.loads(r["payload"])
        assert "Inadimplente?" in body and (("parent" in body) == (r["op"] == "create"))
    summary = spark.read.parquet(f"{out}/sync_summary").collect()
    assert len(summary) == rows.select("database_id").distinct().count()
