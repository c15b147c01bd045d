"""Worked policy histories: verdicts, commands and report rows. All transactions are made up.

A history is a list of steps such as ``N1`` or ``R2 declined``: N, R, E and C are new business,
renewal, endorsement and cancellation, the digit is the effective year, and a step is issued
unless stated.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import policy as ops
from quarry.plans import policy as plans
from quarry.sources.policy import CHECK_COLUMNS
from quarry.sources.tables import numbered

TYPES = {"N": "new business", "R": "renewal", "E": "endorsement", "C": "cancellation"}

# History: (reason, terms of the policy, soft-deleted step with its issue code)
HISTORIES = {
    "N1, E1, R2": (None, 2, {}),
    "R1, R2": (None, 2, {}),
    "N1, R2 declined, R3 deleted, R4": (None, 2, {}),
    "R1, N2": (None, 2, {}),
    "N1, E0": ("sub trans no trans to start term", 1, {}),
    "N1, E?": ("missing effective date", 1, {}),
    "E1, R2": ("sub trans no trans to start term", 1, {}),
    "N1, R2, R2": ("mult bound renewals same term", 2, {}),
    "N1 created, E1": ("incomplete term with sub trans", 1, {}),
    "N1, R2 created, R3": ("incomplete term preceeds new term", 3, {}),
    "N1, C1, C1": ("duplicate cancel", 1, {}),
    "N1, C1, E1 declined": ("cancelled term", 1, {2: "invStatus"}),
    "N1, C1, R2": (None, 2, {}),
    "N1, E1 created, R2": (None, 2, {1: "invUnbound1"}),
    "N1, C1 created, R2": (None, 2, {1: "invUnbound2"}),
    "N1, E1 created, E1 created": (None, 1, {1: "invUnbound3"}),
    "N1, E1 created, E1": (None, 1, {1: "invUnbound4"}),
    "N1, E1 created, C1": (None, 1, {1: "invUnbound5"}),
    "N1 cancelled": (None, 1, {}),
    "N1, E1 bad-endorsement-date": (None, 1, {}),
    "N1, E1 bad-stamp": ("invalid timestamp", 1, {}),
    "N1, E1 bad-date": ("invalid transaction date", 1, {}),
    "N1 bad-effective-date, R2": ("invalid effective date", 1, {}),
}
MARKS = ["MARK Rated", "MARK Bound", "MARK Completed"]


def transaction(history: int, place: int, step: str, base: str) -> dict:
    kind, _, note = step.partition(" ")
    year = "" if kind[1] == "?" else f"202{kind[1]}-0{1 + (TYPES[kind[0]] in ('endorsement', 'cancellation'))}-01"
    row = dict.fromkeys(ops.TEXT_COLUMNS, "")
    row |= {
        "portalId": f"{history}.{place}", "policyNum": f"{base}-01" if base else "", "transType": TYPES[kind[0]],
        "effDate": year, "transEffDate": f"2021-01-0{place + 1}", "transStamp": str(1_610_000_000 + place),
        "transStatus": "issued" if not note or note.startswith("bad") else note, "LOB": "home", "acctName": "Ann",
        "rowSeq": history * 10 + place,
    }
    bad = {"bad-endorsement-date": "endorseEffDate", "bad-stamp": "transStamp", "bad-date": "transEffDate",
           "bad-effective-date": "effDate"}
    if note in bad:
        row[bad[note]] = "2024-13-45"
    return row


@pytest.fixture(scope="module")
def migration(spark):
    rows = [
        transaction(h, i, step, f"P{h}") for h, steps in enumerate(HISTORIES) for i, step in enumerate(steps.split(", "))
    ]
    rows += [transaction(90, i, step, "DUP") for i, step in enumerate(["N1", "N1", "E1"])]
    rows.append(transaction(91, 0, "N1 declined", ""))
    schema = ", ".join(f"{c} string" for c in ops.TEXT_COLUMNS) + ", rowSeq long"
    txns = spark.createDataFrame([tuple(r[c] for c in (*ops.TEXT_COLUMNS, "rowSeq")) for r in rows], schema)
    lists = spark.createDataFrame([], "portalId string, listName string")
    overrides = spark.createDataFrame([], "portalId string, effDate string, transStatus string")
    return plans.run_migration(txns, lists, overrides)


@pytest.fixture(scope="module")
def state(spark):
    """Recorded state of two histories: the first, and the renewed one after a conversion."""
    known = [("0.0", "risk", "q-0", "t1"), ("0.1", "risk", "q-1", "t1"), ("0.2", "risk", "q-2", "t2")]
    items = [(i, [dict(portalId=p, riskId=r, quoteNumber=q, termNumber=t, active=True)]) for i, (p, r, q, t) in enumerate(known)]
    item = ("portalId string, riskId string, quoteNumber string, transactionType string, termNumber string, transactionNumber string, "
            "transactionStatus string, active boolean, inactiveReason string, allowableActions array<string>, policyView boolean")
    fields = [f.split()[0] for f in item.split(", ")]
    rows = [(i, [tuple(d.get(f) for f in fields) for d in data]) for i, data in items]
    return ops.latest_state(spark.createDataFrame(rows, f"callSeq long, data array<struct<{item.replace(' ', ':').replace(',:', ',')}>>"))


def commands(migration, state) -> dict[str, list]:
    found = {}
    for r in sorted(plans.outbox(migration, state).collect(), key=lambda r: (r["policyBase"], r["dupSeq"], r["seq"])):
        name = r["command"] + (f" {r['cmdStatus']}" if r["cmdStatus"] else "")
        found.setdefault((r["policyBase"] or r["portalId"], r["dupSeq"]), []).append((r["portalId"], name, json.loads(r["payload"])))
    return found


def test_verdicts_terms_and_soft_deletes(migration):
    verdicts = {r["policyBase"]: r for r in ops.term_verdicts(migration.checked).where("dupSeq = 0").collect()}
    soft = {}
    for r in migration.checked.where("softDeleted").collect():
        soft.setdefault(r["policyBase"], {})[int(r["portalId"].split(".")[1])] = r["issueCode"]
    for h, (steps, (reason, terms, deleted)) in enumerate(HISTORIES.items()):
        verdict = verdicts[f"P{h}"]
        assert (verdict["reason"], soft.get(f"P{h}", {})) == (reason, deleted), steps
        if reason is None:
            assert verdict["terms"] == terms, steps


def test_duplicate_new_business_forms_its_own_policy(migration):
    rows = migration.checked.where("policyBase = 'DUP'").select("portalId", "dupSeq").collect()
    assert {tuple(r) for r in rows} == {("90.0", 0), ("90.1", 1), ("90.2", 0)}


def test_new_business_moves_before_the_first_renewal(migration):
    h = list(HISTORIES).index("R1, N2")
    row = migration.checked.where(F.col("portalId") == f"{h}.1").first()
    assert (str(row["eff"]), str(row["origEff"]), row["termIdx"]) == ("2020-12-31", "2022-01-01", 0)


def test_commands_follow_terms_and_carry_recorded_values(migration, state):
    sent = commands(migration, state)
    names = lambda key: [(p.split(".")[1], c) for p, c, _ in sent[key]]
    steps = [("0", "NEW"), ("2", "RENEW"), ("1", "ENDORSE")]
    assert names(("P0", 0)) == [(i, c) for i, first in steps for c in (first, *MARKS)]
    payloads = {(p, c): body for p, c, body in sent[("P0", 0)]}
    assert payloads["0.0", "NEW"] == {"id": "0.0", "lob": "home", "insuredName": "Ann", "migratePolicyInd": True}
    assert payloads["0.2", "RENEW"] == {"id": "0.2", "riskId": "risk", "quoteNumber": "", "termNumber": "t1"}
    assert payloads["0.1", "ENDORSE"] == {"id": "0.1", "riskId": "risk", "quoteNumber": "", "termNumber": "t1"}
    assert payloads["0.2", "MARK Bound"] == {
        "id": "0.2", "riskId": "risk", "quoteNumber": "q-2", "termNumber": "t2", "transactionStatus": "Bound"
    }
    assert payloads["0.2", "MARK Completed"]["transactionEffectiveDate"] == "2021-01-03"
    # Nothing is recorded for this policy, which opens with a renewal of a converted policy.
    renewed = {(p, c): body for p, c, body in sent[("P1", 0)]}
    assert renewed["1.0", "RENEW"] == {"id": "1.0", "lob": "home", "convertedPolicyInd": True, "migratePolicyInd": True}
    assert renewed["1.1", "RENEW"] == {"id": "1.1", "quoteNumber": ""}
    assert renewed["1.1", "MARK Rated"] == {"id": "1.1", "transactionStatus": "Rated"}
    cancelled = list(HISTORIES).index("N1 cancelled")
    assert names((f"P{cancelled}", 0)) == [("0", "NEW")]
    assert names(("91.0", 0)) == [("0", "NEW"), ("0", "MARK Rated"), ("0", "DECLINE")]
    rejected = {f"P{h}" for h, (reason, *_) in enumerate(HISTORIES.values()) if reason}
    assert not rejected & {base for base, _ in sent}


def test_every_loaded_row_is_reported_or_soft_deleted(migration, state):
    report = {r["portalId"]: r for r in plans.migration_report(migration, state).collect()}
    soft = {r["portalId"] for r in migration.checked.where("softDeleted").collect()}
    loaded = {r["portalId"] for r in migration.loaded.rows.collect()}
    assert loaded == set(report) | soft and not soft & set(report)
    at = lambda steps, i: f"{list(HISTORIES).index(steps)}.{i}"
    unused = report[at("N1, E1 bad-endorsement-date", 1)]
    assert (unused["endorseEffDate"], unused["failReason"]) == ("N/A", "???")
    assert report[at("N1, E1 bad-stamp", 0)]["failReason"] == "invalid timestamp"
    assert (report["0.0"]["convStatus"], report["0.0"]["termNumber"], report["0.0"]["failReason"]) == ("conv", "t1", "")
    codes = {(r["portalId"], r["issueCode"]) for r in plans.issues(migration).collect()}
    assert {(at("N1, E1 bad-endorsement-date", 1), "invalidDate"), (at("N1, E1 bad-stamp", 0), "invalidStamp")} <= codes
    assert (at("N1, E1 bad-endorsement-date", 0), "invalidDate") not in codes


def test_counts_of_a_run(migration):
    counts = plans.run_counts(migration.loaded).first()
    rejected = sum(reason is not None for reason, *_ in HISTORIES.values())
    assert counts["inputRows"] == counts["loadedRows"] == migration.loaded.rows.count()
    assert (counts["policyGroups"], counts["standaloneQuotes"]) == (len(HISTORIES) + 2, 1)
    assert counts["convertiblePolicies"] == len(HISTORIES) + 2 - rejected


def test_strict_load_stops_at_an_unreadable_value(spark, migration):
    txns = migration.loaded.routed.drop("outcome")
    lists = spark.createDataFrame([], "portalId string, listName string")
    overrides = spark.createDataFrame([], "portalId string, effDate string, transStatus string")
    first = ops.first_bad_line(txns, lists).first()
    with pytest.raises(ValueError, match=f"invalid {first['column']} .* in line {first['rowSeq']},"):
        ops.load_transactions(txns, lists, overrides, strict=True)
    good = txns.where("portalId LIKE '0.%'")
    assert ops.load_transactions(good, lists, overrides, strict=True).rows.count() == 3


def test_reconciliation_names_each_changed_field(spark, migration, state):
    report = plans.migration_report(migration, state)
    same = report.where("portalId IN ('0.0', '0.1', '1.0')").select("portalId", *CHECK_COLUMNS)
    assert plans.reconcile(report, state, same).count() == 0
    term = F.when(F.col("portalId") == "0.0", "t9").otherwise(F.col("termNumber"))
    reason = F.when(F.col("portalId") == "1.0", "old reason").otherwise(F.col("failReason"))
    earlier = same.withColumns({"termNumber": term, "failReason": reason})
    got = {tuple(r) for r in plans.reconcile(report, state, earlier).collect()}
    assert got == {("0.0", 0, "termNumber", "t9", "t1"), ("1.0", 0, "fail reason", "old reason", "???")}


def test_numbers_follow_the_order_over_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"))
    got = numbered(rows.repartition(7).orderBy("x"), "line")
    assert got.where("line != x + 1").isEmpty() and got.count() == 5000


def test_parents_may_be_renewals(spark):
    """Two terms without new business: an issued renewal leads, else the one stamped last."""
    rows = [  # term, place, type, id, status, stamp, follow-on
        (0, 0, "renewal", "a", "created", 9, False), (0, 1, "renewal", "b", "issued", 1, False), (0, 2, "endorsement", "c", "issued", 2, True),
        (1, 3, "renewal", "d", "created", 3, False), (1, 4, "renewal", "e", "declined", 5, False), (1, 5, "renewal", "f", "created", 5, False),
        (1, 6, "cancellation", "g", "issued", 6, True), (2, 7, "endorsement", "h", "issued", 7, True),
    ]
    names = "termIdx int, pos int, transType string, portalId string, finalStatus string, stampSecs long, isFollowOn boolean"
    checked = spark.createDataFrame([(*r, "P", 0) for r in rows], f"{names}, policyBase string, dupSeq int")
    found = {r["portalId"]: (r["parentPortalId"], r["previousLead"]) for r in ops.link_parent(checked).collect()}
    assert (found["c"], found["g"], found["h"], found["a"]) == (("b", None), ("e", "b"), (None, "e"), (None, None))


def test_every_sort_key_of_the_report(spark, migration, state):
    report = plans.migration_report(migration, state)
    kinds = [f.dataType for f in report.schema["reportKey"].dataType.fields]
    # One made-up row for each key, unset there and larger in all later ones; so each key decides once.
    low, high = F.lit("2021-01-01"), F.lit("2022-01-01")
    value = lambda v, kind: (v if kind.typeName() in ("string", "date", "timestamp") else F.year(v.cast("date"))).cast(kind)
    keys = []
    for i in range(len(kinds) + 1):
        for first in (F.lit(None), low) if i < len(kinds) else (low,):
            fields = [value(high, k) if j < i else value(first, k) if j == i else value(high if first is low else low, k) for j, k in enumerate(kinds)]
            keys.append(F.struct(*(f.alias(n) for f, n in zip(fields, plans.KEY_FIELDS))))
    rows = spark.range(1).select(F.explode(F.array(*keys)).alias("reportKey")).repartition(4)
    found = [tuple(r["reportKey"]) for r in plans.order_report(rows).collect()]
    assert found == sorted(found, key=lambda k: [(x is not None, x) for x in k]) and len(set(found)) > len(kinds)


def test_repaired_documents(spark):
    """Made-up quote documents: each of the four keys, an id with two rows, and other keys."""
    docs = {
        "a": {"status": "bound", "brokerNumber": "", "brokerNameAndNumber": "Smith & Sons (12345)", "note": {"x": [1, None]}},
        "b": {"status": "rated", "brokerNumber": "7", "brokerNameAndNumber": "Other (9)", "createdDate": "old"},
        "c": {"brokerNumber": 5, "brokerNameAndNumber": "no number"},
        "d": {"status": "bound"},
    }
    rows = [("a", None, "2021-03-04 05:06:07", 1), ("b", None, "2021-01-01 00:00:00", 1), ("b", "2020-02-02", "2022-02-02 00:00:00", 2), ("c", None, None, 1), ("d", None, None, 1)]
    rows = spark.createDataFrame(rows, "portalId string, created string, at string, rowSeq long")
    rows = rows.select("portalId", F.col("created").cast("date").alias("createdEff"), F.col("at").cast("timestamp").alias("stamp"), "rowSeq")
    state = spark.createDataFrame([("a", "t1", True), ("b", "t2", False), ("c", None, True)], "portalId string, termNumber string, active boolean")
    held = spark.createDataFrame([(k, json.dumps(v)) for k, v in docs.items()] + [("a2", "{broken")], "portalId string, doc string")
    found = {r["portalId"]: json.loads(r["doc"]) for r in plans.patch_documents(held, rows, state, "state").collect()}
    assert found == {
        "a": docs["a"] | {"status": "issued", "brokerNumber": "12345", "createdDate": "2021-03-04", "state": {"termNumber": "t1", "active": True}},
        "b": docs["b"] | {"state": {"termNumber": "t2", "active": False}},
        "c": docs["c"] | {"state": {"active": True}},
    }


def test_policies_are_spread_over_tasks_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 2, raising=False)
    rows = [transaction(h, i, step, f"P{h}") for h in range(100) for i, step in enumerate(["N1", "E1"])]
    schema = ", ".join(f"{c} string" for c in ops.TEXT_COLUMNS) + ", rowSeq long"
    txns = spark.createDataFrame([tuple(r[c] for c in (*ops.TEXT_COLUMNS, "rowSeq")) for r in rows], schema)
    lists = spark.createDataFrame([], "portalId string, listName string")
    overrides = spark.createDataFrame([], "portalId string, effDate string, transStatus string")
    checked = ops.validate(ops.load_transactions(txns, lists, overrides).rows)
    per_task = checked.groupBy(F.spark_partition_id().alias("task")).agg(F.collect_list("policyBase").alias("of")).collect()
    assert len(per_task) > 40
    assert sorted(len(set(r["of"])) * 2 for r in per_task) == sorted(len(r["of"]) for r in per_task)
