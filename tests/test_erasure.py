"""Erasing passengers from layers that were written before."""

import pytest
from helpers import DATA_DIR

from aerolith.jobs import medallion
from aerolith.jobs.erasure import PERSONAL, TABLES, erase_passengers
from aerolith.sources.layers import read_layer

KPIS = medallion.GOLD_TABLES[4:]


def contents(spark, root, tables):
    return {t: sorted(map(str, df.collect())) for t, df in read_layer(spark, root, tables).items()}


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    """Layers of the odd tables, with some ids erased; the KPIs and all tables from before."""
    root = str(tmp_path_factory.mktemp("layers"))
    medallion.run_bronze(spark, f"{DATA_DIR}/odd", root)
    medallion.run_silver(spark, root)
    medallion.run_gold(spark, root)
    before = {layer: contents(spark, f"{root}/{layer}", names) for layer, names in TABLES.items()}
    kpis = contents(spark, f"{root}/gold", KPIS)
    booked = read_layer(spark, f"{root}/silver", ["bookings"])["bookings"].filter("passport_number IS NOT NULL")
    ids = [r[0] for r in booked.join(read_layer(spark, f"{root}/silver", ["passengers"])["passengers"], "passenger_id")
           .select("passenger_id").distinct().orderBy("passenger_id").limit(20).collect()]
    requests = spark.createDataFrame([(i,) for i in [*ids, *ids, None, "nobody"]], "passenger_id string")
    erase_passengers(spark, requests, root)
    return root, ids, requests, before, kpis


def test_listed_ids_are_gone_from_every_layer(spark, layers):
    root, ids, _, before, _ = layers
    for layer, (people, bookings) in TABLES.items():
        tables = read_layer(spark, f"{root}/{layer}", [people, bookings])
        assert all(df.filter(df.passenger_id.isin(ids)).isEmpty() for df in tables.values())
        assert tables[bookings].count() == len(before[layer][bookings])
        nulled = tables[bookings].filter(" AND ".join(f"{c} IS NULL" for c in PERSONAL)).count()
        assert nulled >= len(ids)
        now = contents(spark, f"{root}/{layer}", [people])[people]
        assert set(now) == {r for r in before[layer][people] if not any(f"passenger_id='{i}'" in r for i in ids)}


def test_reports_keep_their_figures(spark, layers):
    root, _, _, _, kpis = layers
    assert contents(spark, f"{root}/gold", KPIS) == kpis
    star = read_layer(spark, f"{root}/gold", medallion.GOLD_TABLES[:4])
    assert {t: sorted(map(str, df.collect())) for t, df in medallion.gold_kpis(star).items()} == kpis


def test_neither_a_second_run_nor_a_rebuild_changes_anything(spark, layers):
    root, _, requests, _, _ = layers
    state = lambda: {layer: contents(spark, f"{root}/{layer}", names) for layer, names in TABLES.items()}
    once = state()
    erase_passengers(spark, requests, root)
    assert state() == once
    medallion.run_silver(spark, root)
    medallion.run_gold(spark, root)
    assert state() == once
