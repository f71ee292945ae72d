"""Approximate profiles stay within their stated error against exact counts."""

from aerolith.jobs import audited
from helpers import DATA_DIR


def test_approx_quantiles_rank_error(spark):
    root = f"{DATA_DIR}/sf0.01"
    values = sorted(r[0] for r in audited.audited_flight_frame(spark, root)
                    .filter("duration_hours IS NOT NULL").select("duration_hours").collect())
    n = len(values)
    for q, v in profiling_rows(spark, root):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        target = -(-q * n // 1)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def profiling_rows(spark, root):
    return [(r[0], r[1]) for r in audited.approx_duration_quantiles(spark, root).collect()]
