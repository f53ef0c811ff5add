"""The command-line jobs, each run on its own sources and targets."""

from __future__ import annotations

import pytest
from wattlake.plans import tables as T
from wattlake.plans.submit import main

DRIVER = '{"driver": "org.apache.derby.jdbc.EmbeddedDriver"}'


@pytest.fixture
def url(request):
    # A database in this process's memory, one for each test.
    return f"jdbc:derby:memory:{request.node.name};create=true"


def test_lots_by_command(spark, sf, tmp_path):
    pages, target = f"{sf}/dpe_feed_pages.parquet", str(tmp_path / "lots")
    main(["land-lots", "--pages", pages, "--target", target])
    before = spark.read.parquet(target).count()
    main(["land-lots", "--pages", pages, "--target", target, "--dataset", "existing", "--lot", "1"])
    assert spark.read.parquet(target).count() == before > 0
