"""Time marks and the audit clock do not depend on the session time zone."""

from __future__ import annotations

import pytest

from orderflow import jobs


@pytest.mark.parametrize("job", [jobs.stage_orders, jobs.late_rows_skipped, jobs.dq_gross_header, jobs.dq_sum_detail])
def test_same_rows_in_every_zone(spark, data_dir, job):
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(str, job(spark, f"{data_dir}/sf0.001").collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == found[2] and found[0]
