"""Operators checked against brute force on small hand-made tables."""

from datetime import datetime
from itertools import product


from dunwell.operators.dialer import list_pair_weights
from dunwell.operators.history import as_of, extreme_per_key, holding_assignments


def test_list_pair_weights_equal_explicit_pairs(spark):
    # Keys on one list, both lists, twice on one list, under several labels, with NULL labels.
    rows = [
        (1, "main", "Harbor Card PH"), (1, "manual", None),
        (2, "MAIN ", "other"), (2, "manual", "harbor card ph "), (2, "manual", "harbor card ph"),
        (3, "main", "harbor card ph"), (3, "main", "harbor card ph"),
        (4, "manual", "other"),
        (5, "main", None), (5, "manual", None),
        (6, "main", "other"), (6, "main", "harbor card ph"), (6, "manual", "other"), (6, "manual", None),
    ]
    df = spark.createDataFrame(rows, "list_key long, list_type string, portfolio string")

    def fold(s):
        return None if s is None else s.rstrip().lower()

    expected = {}
    for key in {r[0] for r in rows}:
        mains = [fold(r[2]) for r in rows if r[0] == key and fold(r[1]) == "main"] or [None]
        manuals = [fold(r[2]) for r in rows if r[0] == key and fold(r[1]) == "manual"] or [None]
        for a, b in product(mains, manuals):
            for label in {a, b} - {None}:
                expected[(key, label)] = expected.get((key, label), 0) + 1
    got_all = {(r.list_key, r.portfolio): r.weight for r in list_pair_weights(df).collect()}
    assert got_all == expected
    got_one = {r.list_key: r.weight for r in list_pair_weights(df, "harbor card ph").collect()}
    assert got_one == {k: w for (k, p), w in expected.items() if p == "harbor card ph"}


def test_extreme_per_key_keeps_ties_and_skips_nulls(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [(1, t1, "a"), (1, t2, "b"), (1, t2, "c"), (2, None, "d"), (None, t2, "e"), (3, t1, "f")]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v string")
    for spread in (True, False):
        got = sorted(r.v for r in extreme_per_key(df, ["k"], "t", latest=True, spread=spread).collect())
        assert got == ["b", "c", "f"]
    assert sorted(r.v for r in extreme_per_key(df, ["k"], "t", latest=False).collect()) == ["a", "f"]


def test_as_of_boundaries(spark):
    at = datetime(2026, 1, 31, 23, 59, 59)
    rows = [
        (1, datetime(2026, 1, 1), at),  # ends exactly at T: out
        (2, at, None),  # starts at T: in
        (3, datetime(2026, 1, 1), datetime(2026, 2, 1)),
        (4, datetime(2026, 2, 1), None),
    ]
    df = spark.createDataFrame(rows, "id long, effective_start timestamp_ntz, effective_end timestamp_ntz")
    assert sorted(r.id for r in as_of(df, at).collect()) == [2, 3]


def test_newest_placement_hides_older_open_one(spark):
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 6, 1)
    rows = [
        (1, 10, "Old Agency", "In Progress", t1, None),
        (1, 11, "New Agency", "Recalled", t2, t2),
        (2, 20, "A", "in progress ", t1, None),
        (2, 21, "B", "In Progress", t1, None),
        (3, 30, "C", "In Progress", None, None),
    ]
    schema = "account_id long, assignment_id long, agency_name string, status string, started_at timestamp_ntz, ended_at timestamp_ntz"
    got = sorted(r.assignment_id for r in holding_assignments(spark.createDataFrame(rows, schema)).collect())
    assert got == [20, 21]


def test_previous_version_stage_across_and_within_days(spark):
    from datetime import timedelta

    from dunwell.plans.accounts import previous_version_stage

    base = datetime(2025, 3, 1, 8)
    # Account 1: several versions in one day, a gap of days, a NULL stage; account 2: one version.
    starts = [base, base + timedelta(hours=1), base + timedelta(hours=2), base + timedelta(days=5), base + timedelta(days=40)]
    stages = ["New", "negotiation ", None, "Closed", "closed"]
    rows = [(1, t, s) for t, s in zip(starts, stages)] + [(2, base, "Legal")]
    df = spark.createDataFrame(rows, "account_id long, effective_start timestamp_ntz, stage string")
    got = {(r.account_id, r.effective_start): (r.has_prev, r.from_stage, r.to_stage) for r in previous_version_stage(df).collect()}

    def fold(s):
        return None if s is None else s.rstrip().lower()

    expected = {}
    for acc in (1, 2):
        mine = sorted((t, s) for a, t, s in rows if a == acc)
        for i, (t, s) in enumerate(mine):
            expected[(acc, t)] = (i > 0, fold(mine[i - 1][1]) if i > 0 else None, fold(s))
    assert got == expected


def test_quality_counts_exact_with_forced_hash_collisions(spark):
    from pyspark.sql import functions as F

    from dunwell.plans.warehouse import quality_counts

    rows = [(1, "a", [1]), (1, "a", [1]), (1, "a", [1]), (None, "b", None), (None, "b", None), (2, "A", []), (3, None, [2])]
    df = spark.createDataFrame(rows, "k long, t string, l array<int>")
    got = quality_counts(df).collect()[0]
    assert (got.row_count, got.null_key_rows, got.repeated_rows) == (7, 2, 3)
    # Same answer when every row hashes alike: the full comparison decides.
    original = F.xxhash64
    try:
        F.xxhash64 = lambda *cols: F.lit(7).cast("long")
        got = quality_counts(df).collect()[0]
    finally:
        F.xxhash64 = original
    assert (got.row_count, got.null_key_rows, got.repeated_rows) == (7, 2, 3)


def test_quality_counts_shuffle_no_whole_rows(spark):
    """Rows stay where they are unless their hash repeats, however large Spark takes the table to be."""
    from dunwell.plans.warehouse import quality_counts

    df = spark.range(50).selectExpr("id % 49 as k", "repeat('note', 100) as notes")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = quality_counts(df)
        assert tuple(counts.first()) == (50, 0, 1)
        assert "SortMergeJoin" not in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
