"""Patched document stores, strict runs, policy histories and repaired hours, on worked cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from oracle import  spark_rows
from quarry.functions import policy as P
from quarry.jobs import policy
from quarry.operators import policy_book as book
from quarry.operators.policy import TEXT_COLUMNS
from quarry.sources.tables import read_table


def txns(spark, rows: list[dict]):
    """Transactions made up for a test; fields not given are empty."""
    names = [*TEXT_COLUMNS, "rowSeq"]
    data = [tuple({**dict.fromkeys(TEXT_COLUMNS, ""), "rowSeq": i, **row}[n] for n in names) for i, row in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(f"`{n}` {'bigint' if n == 'rowSeq' else 'string'}" for n in names))


def expected_document(doc: str, rows: list[dict], item: dict) -> dict:
    """A converted document as its four keys should read, worked out without Spark."""
    out = json.loads(doc)
    dated = any(len((r["createdEffDate"] or "").split("-" if "-" in (r["createdEffDate"] or "") else "/")) == 3 for r in rows)
    stamps = [int(r["transStamp"]) for r in rows if (r["transStamp"] or "").lstrip("+-").isdecimal()]
    stamps = [s for s in stamps if P.STAMP_MIN <= s < P.STAMP_END]
    if stamps and not dated:
        out["createdDate"] = dt.datetime.fromtimestamp(max(stamps), dt.timezone.utc).strftime("%Y-%m-%d")
    if out.get("status") == "bound":
        out["status"] = "issued"
    named = out.get("brokerNameAndNumber")
    if (not isinstance(out.get("brokerNumber"), str) or out["brokerNumber"] == "") and isinstance(named, str):
        _, opened, rest = named.partition("(")
        number, closed, _ = rest.partition(")")
        if opened and closed:
            out["brokerNumber"] = number
    kind, gone = item["transactionType"], item["inactiveReason"] in ("Declined", "Lost", "Expired")
    seen = bool(item["active"]) and kind != "Deletion" or kind in ("New Business", "Renewal") and gone
    out["_pls"] = {**item, "policyView": seen}
    return out


def test_stored_documents_equal_a_plain_restatement(spark, tables_dir):
    read = lambda name: [r.asDict(recursive=True) for r in read_table(spark, tables_dir, name).collect()]
    rows, items = {}, {}
    for row in read("policy_txns"):
        rows.setdefault(row["portalId"], []).append(row)
    for reply in sorted(read("lifecycle_responses"), key=lambda r: r["callSeq"]):
        items.update((item["portalId"], item) for item in reply["data"])
    docs = {r["portalId"]: r["doc"] for r in read("quote_docs")}
    found = policy.policy_store_documents(spark, tables_dir).collect()
    assert sorted(r["portalId"] for r in found) == sorted(docs)
    assert {"patched", "unparsable"} <= {r["outcome"] for r in found}
    for portal_id, outcome, doc in found:
        converted = portal_id != "" and portal_id in rows and portal_id in items
        assert converted == (outcome != "not converted")
        if outcome == "patched":
            assert json.loads(doc) == expected_document(docs[portal_id], rows[portal_id], items[portal_id])
        else:
            assert doc == docs[portal_id]


def test_histories_follow_bases_and_links_through_circles(spark):
    rows = txns(spark, [
        {"portalId": "5", "policyNum": "A-1-01", "prevPortalId": "9"}, {"portalId": "4", "policyNum": "A-1-02"},
        {"portalId": "9", "policyNum": "", "prevPortalId": "5"}, {"portalId": "9", "policyNum": "B-1"},
        {"portalId": "2", "prevPortalId": "unknown"}, {"portalId": "3", "prevPortalId": "unknown"},
        {"portalId": "", "policyNum": "A-1-03", "prevPortalId": "2"}, {"portalId": "7", "prevPortalId": "7"},
    ])
    assert spark_rows(book.histories(rows)) == [
        ("2", "2", 1, 0), ("3", "3", 1, 0), ("4", "4", 3, 2), ("5", "4", 3, 2), ("7", "7", 1, 0), ("9", "4", 3, 2)]
