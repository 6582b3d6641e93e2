"""Payment propensity: as good as knowing the share that paid, and blind to what was loaded later."""

import math

import pytest
from pyspark.sql import functions as F

from dunwell.config import ReportConfig
from dunwell.functions.dates import ntz
from dunwell.plans.propensity import READ, SCORED_AT, payment_propensity
from dunwell.sources.tables import Tables

from compare import sf_dir


def test_scores_use_only_what_was_known(spark):
    tables, cfg = Tables(spark, sf_dir("sf0.01")), ReportConfig()
    rows = {r.account_id: r for r in payment_propensity(tables, cfg).collect()}
    share = sum(r.paid for r in rows.values()) / len(rows)
    loss = -sum(math.log(r.score if r.paid else 1 - r.score) for r in rows.values()) / len(rows)
    assert len(rows) >= 1000 and all(0 < r.score < 1 for r in rows.values())
    assert loss <= -1.05 * (share * math.log(share) + (1 - share) * math.log(1 - share))

    earlier = {name: tables[name].where(F.col("effective_start") <= ntz(SCORED_AT)) for name in READ}
    earlier["phone_call"] = earlier["phone_call"].unionByName(earlier["phone_call"]).repartition(5)
    again = {r.account_id: r.score for r in payment_propensity(Tables.of(spark, **earlier), cfg).collect()}
    assert again == pytest.approx({i: r.score for i, r in rows.items()}, abs=1e-6)
