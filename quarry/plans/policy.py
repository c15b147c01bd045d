"""Policy migration plans: commands, conversion status, the report,
reconciliation with an earlier run, issues and document patches.

The migration is two jobs. The first loads and validates transactions and
plans lifecycle commands (an outbox, one row per command, in the order the
lifecycle service must receive them). The second joins the recorded
replies of the service to produce the 30-column report and the field-level
differences from the previous run's report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import policy as P
from quarry.operators import policy as ops
from quarry.operators import policy_book as book
from quarry.session import stored
from quarry.sources.policy import CHECK_COLUMNS, REPORT_COLUMNS


@dataclass
class Migration:
    """Everything one migration run derives from its inputs."""

    loaded: ops.Loaded
    checked: DataFrame  # policy rows after terms and validation
    quotes: DataFrame  # standalone quotes
    non_policies: DataFrame  # rows with an empty policy base


def standalone_quotes(rows: DataFrame) -> DataFrame:
    """New business with an empty policy base: quotes that never became policies."""
    return rows.where((F.col("policyBase") == "") & (F.col("transType") == P.NEW_BUSINESS))


def run_migration(txns: DataFrame, id_lists: DataFrame, overrides: DataFrame, fallback_sort_date: bool = False) -> Migration:
    """Load, group, build terms and validate. ``txns`` carries ``rowSeq``.

    Several outputs read the validated rows, so these are written once to the shared
    folder. For a single output, ``ops.validate`` on the loaded rows does without.
    """
    loaded = ops.load_transactions(txns, id_lists, overrides, fallback_sort_date)
    checked = stored(ops.validate(loaded.rows), "policy-checked")
    non_policies = loaded.rows.where(F.col("policyBase") == "").withColumn("dupSeq", F.lit(0))
    return Migration(loaded, checked, standalone_quotes(loaded.rows), non_policies)


def outbox(m: Migration, state: DataFrame) -> DataFrame:
    """All planned commands: standalone quotes first, then convertible
    policies; ``seq`` orders commands within one quote or policy. Risk, term and quote
    numbers come from ``state``, the latest recorded state per transaction; where
    nothing is recorded yet, the payload leaves them out."""
    quote_cmds = ops.quote_commands(m.quotes).withColumns(
        {"dupSeq": F.lit(0), "noTermNumber": F.lit(False), "parentPortalId": F.lit(None).cast("string"),
         "valuesFrom": F.col("portalId")}
    )
    policy_cmds = ops.lifecycle_commands(m.checked)
    cols = ["policyBase", "dupSeq", "portalId", "seq", "command", "cmdStatus", "parentPortalId",
            "noTermNumber", "LOB", "acctName", "transEff", "valuesFrom"]
    both = quote_cmds.select(*cols).unionByName(policy_cmds.select(*cols))
    known = state.select(F.col("portalId").alias("valuesFrom"), "riskId", "termNumber", "quoteNumber")
    both = both.join(known, "valuesFrom", "left")
    return both.withColumn("payload", ops.command_payload(both))


def strict_outbox(txns: DataFrame, id_lists: DataFrame, overrides: DataFrame, state: DataFrame, path: str) -> DataFrame:
    """Write the outbox to ``path`` only if every transaction type has a lifecycle command.

    Returns the types that have none; no rows means that the commands were written.
    """
    unknown = stored(book.unknown_types(txns, id_lists), "unknown-types")
    if unknown.isEmpty():
        outbox(run_migration(txns, id_lists, overrides), state).write.parquet(path)
    return unknown


def report_rows(m: Migration) -> DataFrame:
    """Transactions that reach the report: processed rows not soft-deleted
    and rows without a policy, each with its policy's reason (if any)."""
    policy_rows = m.checked.where(~F.col("softDeleted")).select(
        *_row_columns(), F.col("policyReason"), F.col("parseReason")
    )
    others = m.non_policies.select(
        *_row_columns(), F.lit(None).cast("string").alias("policyReason"),
        F.lit(None).cast("string").alias("parseReason"),
    )
    return policy_rows.unionByName(others)


def _row_columns():
    return [
        "portalId", "LOB", "acctId", "acctName", "policyNum", "transType", "origStatus", "prevPortalId",
        "origEff", "exp", "sortDate", "transEff", "createdEff", "origCrEff", "endorseEff", "cancelEff",
        "stamp", "stampSecs", "eff", "rowSeq",
    ]


def conversion_status(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``conv`` when recorded state exists for the id; otherwise ``not conv``
    with the policy's reason, else the row's own, else '???'."""
    s = state.withColumn("_has", F.lit(True))
    joined = rows.join(s, "portalId", "left")
    conv = F.coalesce(F.col("_has"), F.lit(False))
    reason = F.when(conv, F.coalesce(F.col("parseReason"), F.lit(""))).otherwise(
        F.coalesce(F.col("policyReason"), F.col("parseReason"), F.lit(ops.REASON_UNKNOWN))
    )
    return joined.withColumns(
        {"conv": conv, "convStatus": F.when(conv, F.lit("conv")).otherwise(F.lit("not conv")), "failReason": reason}
    ).drop("_has")


def _bool_text(c: Column) -> Column:
    return F.when(c, F.lit("true")).otherwise(F.lit("false"))


def format_report(rows: DataFrame, *extra: str) -> DataFrame:
    """The 30 text columns (plus ``extra`` columns passed through): dates
    ``yyyy-MM-dd`` or 'N/A', stamp with time of day, actions comma-joined;
    state fields blank when not converted."""
    conv = F.col("conv")

    def state(name: str) -> Column:
        return F.when(conv, F.coalesce(F.col(name), F.lit(""))).otherwise(F.lit(""))

    return rows.select(
        "portalId",
        state("riskId").alias("riskId"),
        state("termNumber").alias("termNumber"),
        state("transactionType").alias("transactionType"),
        state("transactionNumber").alias("transactionNumber"),
        state("transactionStatus").alias("transactionStatus"),
        state("quoteNumber").alias("quoteNumber"),
        F.when(conv, _bool_text(F.coalesce(F.col("active"), F.lit(False)))).otherwise(F.lit("N/A")).alias("active"),
        state("inactiveReason").alias("inactiveReason"),
        "LOB", "acctId", "acctName", "policyNum", "transType", "origStatus", "prevPortalId",
        P.format_date(F.col("origEff")).alias("origEffDate"),
        P.format_date(F.col("exp")).alias("expDate"),
        P.format_date(F.col("sortDate")).alias("sortDate"),
        P.format_date(F.col("transEff")).alias("transEffDate"),
        P.format_date(F.col("createdEff")).alias("createdEffDate"),
        P.format_date(F.col("origCrEff")).alias("origCrEffDate"),
        P.format_date(F.col("endorseEff")).alias("endorseEffDate"),
        P.format_date(F.col("cancelEff")).alias("cancelEffDate"),
        P.format_stamp(F.col("stamp")).alias("transStamp"),
        F.when(conv, F.array_join(F.coalesce(F.col("allowableActions"), F.array().cast("array<string>")), ","))
        .otherwise(F.lit("")).alias("allowableActions"),
        "convStatus",
        "failReason",
        _bool_text(conv & F.coalesce(F.col("policyView"), F.lit(False))).alias("policyView"),
        F.lit("no").alias("excluded"),
        *extra,
    )


def excluded_report(excluded: DataFrame) -> DataFrame:
    """Excluded rows: normalised status, blank state, ``not conv``, ``excluded``, ``yes``."""
    blank = F.lit("")
    return excluded.select(
        "portalId", *[blank.alias(c) for c in REPORT_COLUMNS[1:9]],
        "LOB", "acctId", "acctName", "policyNum", "transType",
        F.col("status").alias("origStatus"), "prevPortalId",
        P.format_date(F.col("origEff")).alias("origEffDate"),
        P.format_date(F.col("exp")).alias("expDate"),
        blank.alias("sortDate"),
        P.format_date(F.col("transEff")).alias("transEffDate"),
        P.format_date(F.col("createdEff")).alias("createdEffDate"),
        P.format_date(F.col("origCrEff")).alias("origCrEffDate"),
        P.format_date(F.col("endorseEff")).alias("endorseEffDate"),
        P.format_date(F.col("cancelEff")).alias("cancelEffDate"),
        P.format_stamp(F.col("stamp")).alias("transStamp"),
        blank.alias("allowableActions"),
        F.lit("not conv").alias("convStatus"),
        F.lit("excluded").alias("failReason"),
        blank.alias("policyView"),
        F.lit("yes").alias("excluded"),
        F.col("rowSeq"),
    )


KEY_FIELDS = ("part", "noNumber", "policyNum", "eff", "k", "stamp", "rowSeq")


def keyed_report(m: Migration, state: DataFrame) -> DataFrame:
    """Formatted report rows of processed transactions with their sort key:
    policy number (empty first), corrected effective date, then transaction
    order within that (sort date where dated, else by stamp). Rows without a
    policy number have no common order to keep, so each sorts by its own date."""
    rows = conversion_status(report_rows(m), state)
    alone = F.when(F.col("policyNum") == "", F.col("rowSeq"))
    w = Window.partitionBy("policyNum", "eff", alone).orderBy(F.col("stampSecs").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    k = F.coalesce(F.col("sortDate"), F.when(F.col("stampSecs").isNotNull(), F.max("sortDate").over(w)))
    keyed = rows.withColumn("_k", k)
    key = F.struct(
        F.lit(0).alias("part"),
        F.when(F.col("policyNum") == "", 0).otherwise(1).alias("noNumber"),
        F.col("policyNum").alias("policyNum"),
        F.col("eff").alias("eff"),
        F.col("_k").alias("k"),
        F.col("stampSecs").alias("stamp"),
        F.col("rowSeq").alias("rowSeq"),
    )
    return format_report(keyed.withColumn("reportKey", key), "reportKey")


def union_report(reported: DataFrame, excluded: DataFrame) -> DataFrame:
    """Report rows plus excluded rows (blank state, marked excluded), which
    sort last in file order."""
    key = F.struct(
        F.lit(1).alias("part"),
        F.lit(0).alias("noNumber"),
        F.lit("").alias("policyNum"),
        F.lit(None).cast("date").alias("eff"),
        F.lit(None).cast("date").alias("k"),
        F.lit(None).cast("bigint").alias("stamp"),
        F.col("rowSeq").alias("rowSeq"),
    )
    ex = excluded_report(excluded).withColumn("reportKey", key).select(*REPORT_COLUMNS, "reportKey")
    return reported.unionByName(ex)


def order_report(report: DataFrame) -> DataFrame:
    """Sort by ``reportKey`` (NULL dates first), a distributed range sort."""
    return report.orderBy(
        *[F.col(f"reportKey.{f}").asc_nulls_first() for f in KEY_FIELDS]
    )


def migration_report(m: Migration, state: DataFrame) -> DataFrame:
    """The 30-column report with its ordering key ``reportKey``."""
    return union_report(keyed_report(m, state), m.loaded.excluded)


# --------------------------------------------------------------------------
# Reconciliation


def compare_actions(old_text: Column, new_list: Column) -> Column:
    """Action lists match when their lengths agree and every old action is in the new list."""
    old = F.when(old_text == "", F.array().cast("array<string>")).otherwise(F.split(old_text, ",", -1))
    new = F.coalesce(new_list, F.array().cast("array<string>"))
    every = F.forall(old, lambda a: F.array_contains(new, a))
    return (F.size(old) == F.size(new)) & F.coalesce(every, F.lit(False))


def reconcile(report: DataFrame, state: DataFrame, checks: DataFrame) -> DataFrame:
    """Field-level was/now differences for ids in both runs.

    Now not converted: a changed conversion status, else a changed reason.
    Now converted: a changed conversion status, then each change in term
    number, transaction type, number and status, quote suffix, active,
    inactive reason and allowed actions, in that order.
    """
    mine = report.where(F.col("excluded") == "no").select(
        "portalId", "convStatus", "failReason", "termNumber", "transactionType", "transactionNumber",
        "transactionStatus", "quoteNumber", "active", "inactiveReason",
    )
    acts = state.select("portalId", F.col("allowableActions").alias("_newActs"))
    chk = checks.select("portalId", *[F.col(c).alias(f"was_{c}") for c in CHECK_COLUMNS])
    j = mine.join(chk, "portalId", "inner").join(acts, "portalId", "left")
    conv = F.col("convStatus") == "conv"
    was_suffix = F.when(F.col("was_convStatus") != "not conv", P.quote_suffix(F.col("was_quoteNumber"))).otherwise(
        F.lit("")
    )
    now_suffix = P.quote_suffix(F.col("quoteNumber"))
    new_acts = F.array_join(F.coalesce(F.col("_newActs"), F.array().cast("array<string>")), ",")

    def diff(field: str, was: Column, now: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(field).alias("field"), was.alias("was"), now.alias("now")))

    changes = F.array(
        diff("conv", F.col("was_convStatus"), F.col("convStatus"), ~conv & (F.col("was_convStatus") != F.col("convStatus"))),
        diff("fail reason", F.col("was_failReason"), F.col("failReason"),
             ~conv & (F.col("was_convStatus") == F.col("convStatus")) & (F.col("was_failReason") != F.col("failReason"))),
        diff("conv", F.concat_ws("/", F.col("was_convStatus"), F.col("was_failReason")), F.col("convStatus"),
             conv & (F.col("was_convStatus") != "conv")),
        diff("termNumber", F.col("was_termNumber"), F.col("termNumber"), conv & (F.col("was_termNumber") != F.col("termNumber"))),
        diff("transType", F.col("was_transactionType"), F.col("transactionType"),
             conv & (F.col("was_transactionType") != F.col("transactionType"))),
        diff("transNum", F.col("was_transactionNumber"), F.col("transactionNumber"),
             conv & (F.col("was_transactionNumber") != F.col("transactionNumber"))),
        diff("transStatus", F.col("was_transactionStatus"), F.col("transactionStatus"),
             conv & (F.col("was_transactionStatus") != F.col("transactionStatus"))),
        diff("quoteNumber", was_suffix, now_suffix, conv & (was_suffix != now_suffix)),
        diff("active", F.col("was_active"), F.col("active"), conv & (F.col("was_active") != F.col("active"))),
        diff("inactReas", F.col("was_inactiveReason"), F.col("inactiveReason"),
             conv & (F.col("was_inactiveReason") != F.col("inactiveReason"))),
        diff("allowActs", F.col("was_allowableActions"), new_acts,
             conv & ~compare_actions(F.col("was_allowableActions"), F.col("_newActs"))),
    )
    out = j.select("portalId", F.posexplode(F.array_compact(changes)).alias("pos", "d"))
    return out.select(
        "portalId", F.col("pos").cast("int").alias("pos"), F.col("d")["field"].alias("field"),
        F.col("d")["was"].alias("was"), F.col("d")["now"].alias("now"),
    )


# --------------------------------------------------------------------------
# Issues, counts and documents


def issues(m: Migration, unknown_types: DataFrame | None = None) -> DataFrame:
    """Rejected and adjusted rows with their issue code: policy rejections
    (every row of a policy rejected while building terms, the detecting row
    of a validation failure), soft deletes, and rows with unreadable values."""
    cols = ["portalId", "rowSeq", "LOB", "acctId", "policyNum", "transType", "status"]
    failed = F.when(F.col("parseIssue").isNull() & F.col("reportsFailure"), F.col("policyIssue"))
    soft = F.when(F.col("softDeleted"), F.col("issueCode"))
    found = F.array_union(F.array_compact(F.array(F.col("parseIssue"), failed, soft)), ops.value_issues())
    out = m.checked.select(*cols, F.explode(found).alias("issueCode")).unionByName(
        m.non_policies.select(*cols, F.explode(ops.value_issues()).alias("issueCode"))
    )
    if unknown_types is not None:
        out = out.unionByName(unknown_types.select(*cols, F.lit(ops.ISSUE_UNKNOWN_TYPE).alias("issueCode")))
    return out


def run_counts(loaded: ops.Loaded) -> DataFrame:
    """One row of counts for the run, from one pass over all rows and one over the policies."""
    quote = (P.policy_base(F.col("policyNum")) == "") & (F.col("transType") == P.NEW_BUSINESS)
    done = F.col("outcome") == "processed"
    rows = loaded.routed.agg(
        F.count("*").alias("inputRows"),
        F.count_if(done).alias("loadedRows"),
        *[F.count_if(F.col("outcome") == o).alias(f"{o}Rows") for o in ("skipped", "dropped", "excluded")],
        F.count_if(done & quote).alias("standaloneQuotes"),
    )
    policies = ops.term_verdicts(ops.validate(loaded.rows)).agg(
        F.count("*").alias("policyGroups"),
        F.count_if("parsed").alias("parsedPolicies"),
        F.count_if("convertible").alias("convertiblePolicies"),
    )
    both = rows.unionByName(policies, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in both.columns])


def patch_documents(docs: DataFrame, rows: DataFrame, state: DataFrame, state_key: str) -> DataFrame:
    """Backfill and repair quote documents of converted transactions.

    ``createdDate`` comes from the stamp's date when the transaction has no
    created date; status ``bound`` becomes ``issued``; an empty or non-text
    ``brokerNumber`` is filled from the first parentheses of
    ``brokerNameAndNumber``; the latest lifecycle state is stored under
    ``state_key``. Where an id repeats, its last row in file order counts. All other keys are kept. Unparsable documents are skipped.
    """
    state_json = state.select(
        "portalId",
        F.to_json(F.struct(*[F.col(c) for c in state.columns if c != "portalId"])).alias("_state"),
    )
    last = F.max_by(F.struct("createdEff", "stamp"), F.struct("rowSeq", "createdEff", "stamp")).alias("last")
    tx = rows.groupBy("portalId").agg(last).select("portalId", "last.*")
    j = docs.join(state_json, "portalId", "inner").join(tx, "portalId", "inner")
    created = F.when(F.col("createdEff").isNull(), F.col("stamp"))
    patched = j.select("portalId", _patched(created, state_key).alias("doc"))
    return patched.where(F.col("doc").isNotNull())


def _patched(created: Column, state_key: str) -> Column:
    """The JSON object ``doc`` with its four keys repaired, NULL if it is no object.

    ``created`` is the instant whose date becomes ``createdDate``, if any; the JSON text
    ``_state`` goes under ``state_key``.
    """
    fields = F.expr("try_cast(try_parse_json(doc) AS MAP<STRING, VARIANT>)")

    def text(key: str) -> Column:
        """The value of ``key`` if it is a string."""
        value = fields[key]
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    def as_variant(value: Column) -> Column:
        # A JSON string value as a variant: wrap it in an object, parse, and take the field.
        return F.variant_get(F.parse_json(F.to_json(F.struct(value.alias("v")))), "$.v", "variant")

    named = F.regexp_extract(text("brokerNameAndNumber"), r"^[^(]*\(([^)]*)\)", 1)
    has_number = text("brokerNameAndNumber").rlike(r"^[^(]*\([^)]*\)")
    updates = {
        "createdDate": F.when(created.isNotNull(), as_variant(F.date_format(created, "yyyy-MM-dd"))),
        "status": F.when(text("status") == "bound", as_variant(F.lit("issued"))),
        "brokerNumber": F.when((F.coalesce(text("brokerNumber"), F.lit("")) == "") & has_number, as_variant(named)),
        state_key: F.parse_json("_state"),
    }
    changed = F.map_filter(F.map_from_arrays(F.array(*map(F.lit, updates)), F.array(*updates.values())), lambda k, v: v.isNotNull())
    kept = F.map_filter(fields, lambda k, v: ~F.map_contains_key(changed, k))
    return F.to_json(F.map_concat(kept, changed))


def patch_store(docs: DataFrame, txns: DataFrame, responses: DataFrame, state_key: str = "_pls") -> DataFrame:
    """``(portalId, outcome, doc)`` of every classified document in ``docs``.

    A document is converted if its transaction is in the extract and has recorded state.
    Converted documents are 'patched', unless they are 'too large' or 'unparsable'; these and the ones 'not
    converted' stay as they are. The creation date comes from the latest readable stamp, if no row of the
    transaction carries a created date. ``state_key`` takes the last recorded item whole, with its policy view flag.
    """
    tx = txns.where("portalId != ''").groupBy("portalId").agg(
        F.max(P.stamp_value(F.col("transStamp"))).alias("_stamp"),
        F.bool_or(~P.is_missing_date(F.col("createdEffDate"))).alias("_dated"),
    )
    items = ops.state_items(responses).groupBy(F.col("item")["portalId"].alias("portalId")).agg(
        F.max_by("item", F.struct("callSeq", "pos")).alias("item")
    )
    whole = F.col("item").withField("policyView", ops.view_flag(F.col("item")))
    items = items.select("portalId", F.to_json(whole, {"ignoreNullFields": "false"}).alias("_state"))
    known = docs.join(tx.join(items, "portalId"), "portalId", "left")
    outcome = (
        F.when(F.col("_state").isNull(), F.lit("not converted"))
        .when(F.col("status") == "ok", F.lit("patched"))
        .otherwise(F.col("status"))
    )
    patched = _patched(F.when(~F.col("_dated"), F.col("_stamp")), state_key)
    return known.withColumn("outcome", outcome).select(
        "portalId", "outcome", F.when(F.col("outcome") == "patched", patched).otherwise(F.col("doc")).alias("doc")
    )
