"""Policy operators: load, group, build terms, validate and plan commands.

Transactions stay flat rows. A policy is the key ``(policyBase, dupSeq)``;
a term is ``termIdx`` within it. Every sequential rule of the migration is a
window over one policy (file order, term order, the next row of a term) or
an aggregate per term, so all of it runs after one shuffle by policy base.

Row order inside a term follows the sort rule for transactions: by sort date
when both rows have one, else by stamp. That pairwise rule is not a total
order when some dates are missing, so the order used here is the repeatable
key ``(k, stamp, rowSeq)`` where ``k`` is the row's sort date, or for an
undated row the greatest sort date among rows of the same scope stamped no
later than it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import policy as P

TEXT_COLUMNS = (
    "portalId", "effDate", "expDate", "policyNum", "transType", "transEffDate", "transStatus",
    "prevPortalId", "LOB", "acctId", "createdEffDate", "origCrEffDate", "endorseEffDate",
    "cancelEffDate", "transStamp", "acctName",
)
POLICY_KEY = ("policyBase", "dupSeq")
#: Transactions that one task validates. It sorts them for several windows at once and so holds them several times.
ROWS_PER_TASK = 50_000
# File order is the line position; distinct rows that share one are ordered by
# these fields, so every ordering below is total up to exact repeats.
TIE_BREAK = ("portalId", "transType", "transStatus", "transEffDate", "transStamp", "acctName")

# Reasons are output data: their spelling is kept as the migration reports them.
REASON_MISSING_EFF = "missing effective date"
REASON_NO_START = "sub trans no trans to start term"
REASON_MULTI_BOUND = "mult bound renewals same term"
REASON_INCOMPLETE_SUB = "incomplete term with sub trans"
REASON_INCOMPLETE_NEXT = "incomplete term preceeds new term"
REASON_DUP_CANCEL = "duplicate cancel"
REASON_CANCELLED_TERM = "cancelled term"
REASON_UNKNOWN = "???"
REASON_INVALID = {
    "effDate": "invalid effective date",
    "transEffDate": "invalid transaction date",
    "endorseEffDate": "invalid endorsement date",
    "cancelEffDate": "invalid cancellation date",
    "transStamp": "invalid timestamp",
}

# Issue codes: one output per code for rejected and adjusted transactions.
ISSUE_MISSING_EFF = "missEffDate"
ISSUE_NO_START = "invTermNoStart"
ISSUE_MULTI_BOUND = "invTermDup"
ISSUE_INCOMPLETE_SUB = "invTermUnBnd"
ISSUE_INCOMPLETE_NEXT = "invTermUnBnd2"
ISSUE_UNBOUND_LAST_ENDORSE = "invUnbound1"
ISSUE_UNBOUND_LAST_CANCEL = "invUnbound2"
ISSUE_UNBOUND_SAME_UNISSUED = "invUnbound3"
ISSUE_UNBOUND_SAME_ISSUED = "invUnbound4"
ISSUE_UNBOUND_OTHER = "invUnbound5"
ISSUE_DUP_CANCEL = "dupCancel"
ISSUE_CANCELLED_TERM = "cancelledTerm"
ISSUE_STATUS = "invStatus"
ISSUE_INVALID_DATE = "invalidDate"
ISSUE_INVALID_STAMP = "invalidStamp"
ISSUE_UNKNOWN_TYPE = "unknownType"


# --------------------------------------------------------------------------
# Load


def file_order() -> list[Column]:
    """Sort key of the file order: ``rowSeq``, then the tie-breaking fields."""
    return [F.col("rowSeq").asc(), *[F.col(c).asc_nulls_first() for c in TIE_BREAK]]


def id_list(id_lists: DataFrame, name: str, keep_empty: bool = False) -> DataFrame:
    """Distinct ids of one side list: text before the first ',', untrimmed; empty ones only if asked for."""
    ids = id_lists.where(F.col("listName") == name).select(P.first_field(F.col("portalId")).alias("portalId"))
    return ids.where(F.col("portalId").isNotNull() if keep_empty else F.col("portalId") != "").distinct()


def is_complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in TEXT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def filter_rows(txns: DataFrame, drop_ids: DataFrame) -> DataFrame:
    """Drop short rows, empty ids and ids on the drop list; none reach the report."""
    whole = txns.where(is_complete(txns) & (F.col("portalId") != ""))
    return whole.join(drop_ids, "portalId", "left_anti")


def skip_processed(txns: DataFrame, history_ids: DataFrame) -> DataFrame:
    """Set aside transactions already processed by an earlier run (anti join)."""
    return txns.join(history_ids, "portalId", "left_anti")


def normalize_status(txns: DataFrame) -> DataFrame:
    """Keep the original status and effective date; ``bound`` becomes ``issued``."""
    return txns.withColumns(
        {
            "origStatus": F.col("transStatus"),
            "origEffDate": F.col("effDate"),
            "status": F.when(F.col("transStatus") == P.BOUND, F.lit(P.ISSUED)).otherwise(F.col("transStatus")),
        }
    )


def mark_excluded(txns: DataFrame, exclude_ids: DataFrame) -> DataFrame:
    """Add ``excluded``: the id is on the exclusion list."""
    flags = exclude_ids.select("portalId", F.lit(True).alias("_excl"))
    marked = txns.join(flags, "portalId", "left")
    return marked.withColumn("excluded", F.coalesce(F.col("_excl"), F.lit(False))).drop("_excl")


def apply_overrides(txns: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the effective date text and status where the override names the id."""
    o = overrides.select(
        "portalId", F.col("effDate").alias("_oEff"), F.col("transStatus").alias("_oStatus")
    )
    joined = txns.join(o, "portalId", "left")
    return joined.withColumns(
        {
            "effDate": F.coalesce(F.col("_oEff"), F.col("effDate")),
            "status": F.coalesce(F.col("_oStatus"), F.col("status")),
        }
    ).drop("_oEff", "_oStatus")


def clean_values(txns: DataFrame) -> DataFrame:
    """Typed dates and stamp next to the text, plus ``invalidColumns``.

    ``effDate`` is read from the (possibly overridden) text; ``origEff`` from
    the original. ``sortDate`` is the transaction effective date. Each text
    is parsed once. A value that cannot be read is null, and its column is named
    in ``invalidColumns``; the row stays.
    """
    targets = [
        ("origEffDate", "origEff"), ("effDate", "eff"), ("expDate", "exp"), ("transEffDate", "transEff"),
        ("createdEffDate", "createdEff"), ("origCrEffDate", "origCrEff"), ("endorseEffDate", "endorseEff"),
        ("cancelEffDate", "cancelEff"),
    ]
    parsed = txns.withColumns(
        {
            **{f"_p_{raw}": P.parsed_date(F.col(raw)) for raw, _ in targets},
            **{f"_m_{raw}": P.is_missing_date(F.col(raw)) for raw, _ in targets},
            "_secs": P.stamp_seconds(F.col("transStamp")),
        }
    )
    in_range = F.coalesce(F.col("_secs").between(P.STAMP_MIN, P.STAMP_END - 1), F.lit(False))
    invalid = [F.when(~F.col(f"_m_{raw}") & F.col(f"_p_{raw}").isNull(), F.lit(raw)) for raw, _ in targets]
    return parsed.select(
        *txns.columns,
        *[F.when(~F.col(f"_m_{raw}"), F.col(f"_p_{raw}")).alias(name) for raw, name in targets],
        F.when(in_range, F.col("_secs")).alias("stampSecs"),
        F.when(in_range, F.timestamp_seconds("_secs")).alias("stamp"),
        F.when(~F.col("_m_transEffDate"), F.col("_p_transEffDate")).alias("sortDate"),
        P.policy_base(F.col("policyNum")).alias("policyBase"),
        F.array_compact(F.array(*invalid, F.when(~in_range, F.lit("transStamp")))).alias("invalidColumns"),
    )


def sort_date_fallback(txns: DataFrame) -> DataFrame:
    """Optional: an issued row without a transaction date sorts by its effective
    date (new business), endorsement date or cancellation date."""
    fallback = (
        F.when(F.col("transType") == P.NEW_BUSINESS, F.col("eff"))
        .when(F.col("transType") == P.ENDORSEMENT, F.col("endorseEff"))
        .when(F.col("transType") == P.CANCELLATION, F.col("cancelEff"))
    )
    use = F.col("sortDate").isNull() & (F.col("status") == P.ISSUED)
    return txns.withColumn("sortDate", F.when(use, fallback).otherwise(F.col("sortDate")))


@dataclass
class Loaded:
    """Outcome of the load phase; every input row lands in exactly one of the last four frames."""

    routed: DataFrame  # all input rows with their ``outcome``
    rows: DataFrame  # transactions to process
    excluded: DataFrame  # set aside, reported as excluded
    skipped: DataFrame  # already processed by an earlier run
    dropped: DataFrame  # short rows, empty ids, drop list


def route_rows(txns: DataFrame, id_lists: DataFrame) -> DataFrame:
    """``outcome`` of every row: dropped, skipped, excluded or processed, in that order of
    precedence, after one join with the ids of all side lists."""
    ids = id_lists.where(F.col("listName").isin("drop", "history", "exclude")).select(
        P.first_field(F.col("portalId")).alias("portalId"), "listName"
    )
    listed = ids.where("portalId != ''").groupBy("portalId").agg(F.collect_set("listName").alias("_lists"))
    on = lambda name: F.coalesce(F.array_contains("_lists", name), F.lit(False))
    whole = is_complete(txns) & (F.col("portalId") != "")
    outcome = (
        F.when(~whole | on("drop"), F.lit("dropped"))
        .when(on("history"), F.lit("skipped"))
        .when(on("exclude"), F.lit("excluded"))
        .otherwise(F.lit("processed"))
    )
    return txns.join(listed, "portalId", "left").withColumn("outcome", outcome).drop("_lists")


def first_bad_line(txns: DataFrame, id_lists: DataFrame) -> DataFrame:
    """The first line, by ``rowSeq``, that is short or has an invalid date or stamp; else no row.

    ``column`` and ``raw`` give its first invalid value and are null for a short line. Whole lines
    without an id, or with one on the history or drop list, are not looked at. Distinct bad lines
    that share the position all appear.
    """
    states = {c: P.date_state(F.col(c)) for c in P.DATE_COLUMNS} | {"transStamp": P.stamp_state(F.col("transStamp"))}
    found = F.coalesce(
        *[F.when(s == P.INVALID, F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))) for c, s in states.items()]
    )
    short = ~is_complete(txns)
    bad = txns.withColumn("_short", short).withColumn("_bad", F.when(~F.col("_short"), found))
    bad = bad.where(F.col("_short") | (F.col("_bad").isNotNull() & (F.col("portalId") != "")))
    listed = id_lists.where(F.col("listName").isin("history", "drop")).select(P.first_field(F.col("portalId")).alias("_id"))
    bad = bad.join(listed.distinct(), ~F.col("_short") & (F.col("portalId") == F.col("_id")), "left_anti")
    first = bad.agg(F.min("rowSeq").alias("rowSeq"))
    return bad.join(first, "rowSeq", "left_semi").distinct().select("rowSeq", "portalId", "_bad.column", "_bad.raw")


def load_transactions(
    txns: DataFrame, id_lists: DataFrame, overrides: DataFrame, fallback_sort_date: bool = False, strict: bool = False
) -> Loaded:
    """Filter, skip processed ids, normalise status, set aside exclusions,
    apply overrides, clean dates and stamps and derive the policy base.

    ``rejectReason`` names an unreadable value that the policy rules depend on.
    With ``strict``, a short line or unreadable value ends the run here, before anything is
    written; the error names the first one.
    """
    if strict:
        bad = first_bad_line(txns, id_lists).first()
        if bad is not None:
            what = f"invalid {bad['column']} {bad['raw']!r}" if bad["column"] else "missing fields"
            raise ValueError(f"{what} in line {bad['rowSeq']}, transaction {bad['portalId']!r}")
    routed = route_rows(txns, id_lists)
    part = lambda outcome: routed.where(F.col("outcome") == outcome).drop("outcome")
    rows = clean_values(apply_overrides(normalize_status(part("processed")), overrides))
    used = ["effDate", "transEffDate", "transStamp"]
    if fallback_sort_date:
        rows = sort_date_fallback(rows)
        used += ["endorseEffDate", "cancelEffDate"]
    reasons = [F.when(F.array_contains("invalidColumns", c), F.lit(REASON_INVALID[c])) for c in used]
    return Loaded(
        routed=routed,
        rows=rows.withColumn("rejectReason", F.coalesce(*reasons)),
        excluded=clean_values(normalize_status(part("excluded"))),
        skipped=part("skipped"),
        dropped=part("dropped"),
    )


def value_issues() -> Column:
    """Issue codes of a row's unreadable values: one for dates, one for the stamp."""
    stamp = F.array_contains("invalidColumns", "transStamp")
    dates = F.size("invalidColumns") > stamp.cast("int")
    return F.array_compact(F.array(F.when(dates, F.lit(ISSUE_INVALID_DATE)), F.when(stamp, F.lit(ISSUE_INVALID_STAMP))))


# --------------------------------------------------------------------------
# Group


def spread_policies(rows: DataFrame) -> DataFrame:
    """Deal policies to as many tasks as their rows need, so that a task's memory does not grow with the table."""
    tasks = max(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, "policyBase")


def split_duplicates(rows: DataFrame) -> DataFrame:
    """``dupSeq``: each new-business row after the first of its base, in file
    order, forms its own one-row policy; all other rows have 0."""
    w = Window.partitionBy("policyBase").orderBy(*file_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_nb = F.col("transType") == P.NEW_BUSINESS
    nb_count = F.sum(is_nb.cast("int")).over(w)
    dup = F.when((F.col("policyBase") != "") & is_nb, nb_count - 1).otherwise(0)
    return rows.withColumn("dupSeq", dup.cast("int"))


def group_policies(rows: DataFrame) -> DataFrame:
    """Per policy: ``firstTermEffDate`` (minimum effective date over the first
    row of any type and the new-business and renewal rows) and whether any
    row lacks an effective date. Rows with an empty base are not policies."""
    w_first = Window.partitionBy(*POLICY_KEY).orderBy(*file_order())
    w = Window.partitionBy(*POLICY_KEY)
    starts = F.col("transType").isin(P.NEW_BUSINESS, P.RENEWAL) | (F.row_number().over(w_first) == 1)
    return rows.withColumn("_start", starts).withColumns(
        {
            "firstTermEffDate": F.min(F.when(F.col("_start"), F.col("eff"))).over(w),
            "missingEff": F.max(F.col("eff").isNull().cast("int")).over(w) == 1,
        }
    ).drop("_start")


# --------------------------------------------------------------------------
# Terms


def backdate_new_business(rows: DataFrame) -> DataFrame:
    """New business sharing a renewal's date, or later than the first term
    date, moves to the day before ``firstTermEffDate``."""
    is_nb = F.col("transType") == P.NEW_BUSINESS
    shares = F.max((F.col("transType") == P.RENEWAL).cast("int")).over(Window.partitionBy(*POLICY_KEY, "eff")) == 1
    move = is_nb & (shares | (F.col("eff") > F.col("firstTermEffDate")))
    return rows.withColumn("eff", F.when(move, F.date_sub(F.col("firstTermEffDate"), 1)).otherwise(F.col("eff")))


def merge_quote_terms(rows: DataFrame) -> DataFrame:
    """``termDate`` for renewals: a renewal term (one per effective date) whose
    renewals are all deleted or declined folds into the next surviving term,
    cascading; the last term always survives. New business keeps its own date."""
    is_ren = F.col("transType") == P.RENEWAL
    quote_only = F.min(
        F.when(is_ren, F.col("status").isin(P.DELETED, P.DECLINED).cast("int"))
    ).over(Window.partitionBy(*POLICY_KEY, "eff"))
    last_ren = F.max(F.when(is_ren, F.col("eff"))).over(Window.partitionBy(*POLICY_KEY))
    survivor = is_ren & ((quote_only == 0) | (F.col("eff") == last_ren))
    w_after = (
        Window.partitionBy(*POLICY_KEY)
        .orderBy("eff")
        .rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    withs = rows.withColumn("_surv", survivor)
    target = F.min(F.when(F.col("_surv"), F.col("eff"))).over(w_after)
    term_date = (
        F.when(is_ren, target)
        .when(F.col("transType") == P.NEW_BUSINESS, F.col("eff"))
    )
    return withs.withColumn("termDate", term_date).drop("_surv")


def order_terms(rows: DataFrame) -> DataFrame:
    """``termIdx`` for term-opening rows (new business first, then by date),
    ``nTerms`` per policy and ``convertedPolicy`` (first term is a renewal)."""
    w = Window.partitionBy(*POLICY_KEY).orderBy(F.col("termDate").asc_nulls_last())
    opening = F.col("termDate").isNotNull()
    ranked = rows.withColumn("termIdx", F.when(opening, F.dense_rank().over(w) - 1))
    w_all = Window.partitionBy(*POLICY_KEY)
    return ranked.withColumns(
        {
            "nTerms": F.max(F.col("termIdx")).over(w_all) + 1,
            "convertedPolicy": F.max((F.col("transType") == P.NEW_BUSINESS).cast("int")).over(w_all) == 0,
        }
    )


def assign_terms(rows: DataFrame) -> DataFrame:
    """Backward, inclusive as-of match of follow-ons to the latest term whose
    date is on or before their effective date (terms first on ties). Term
    openings sort as markers among the rows, so one running window per policy
    does the match without a join."""
    is_follow = ~F.col("transType").isin(P.NEW_BUSINESS, P.RENEWAL)
    at = F.when(is_follow, F.col("eff")).otherwise(F.col("termDate"))
    w = (
        Window.partitionBy(*POLICY_KEY)
        .orderBy(at.asc_nulls_first(), is_follow.cast("int"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = F.last(F.col("termIdx"), ignorenulls=True).over(w)
    return rows.withColumns(
        {"isFollowOn": is_follow, "termIdx": F.when(is_follow, matched).otherwise(F.col("termIdx"))}
    )


def build_terms(grouped: DataFrame) -> DataFrame:
    """Back-date new business, fold quote-only renewal terms, order terms and
    assign follow-ons; ``parseReason`` rejects a policy with an unreadable value
    that its rules need, a missing effective date or a follow-on before every term."""
    termed = (
        grouped.transform(backdate_new_business)
        .transform(merge_quote_terms)
        .transform(order_terms)
        .transform(assign_terms)
    )
    pw = Window.partitionBy(*POLICY_KEY)
    no_start = F.max((F.col("isFollowOn") & F.col("termIdx").isNull()).cast("int")).over(pw) == 1
    unreadable = F.min("rejectReason").over(pw)
    reason = F.coalesce(
        unreadable, F.when(F.col("missingEff"), F.lit(REASON_MISSING_EFF)).when(no_start, F.lit(REASON_NO_START))
    )
    code = (
        F.when(unreadable == REASON_INVALID["transStamp"], F.lit(ISSUE_INVALID_STAMP))
        .when(unreadable.isNotNull(), F.lit(ISSUE_INVALID_DATE))
        .when(F.col("missingEff"), F.lit(ISSUE_MISSING_EFF))
        .when(no_start, F.lit(ISSUE_NO_START))
    )
    return termed.withColumns({"parseReason": reason, "parseIssue": code})


# --------------------------------------------------------------------------
# Order


def with_order_key(df: DataFrame, scope: list, name: str) -> DataFrame:
    """Add the key's first part as ``<name>K`` so it can be reused in windows."""
    w = Window.partitionBy(*scope).orderBy(F.col("stampSecs").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Rows without a stamp sort first in the frame but are not "stamped no
    # later", so their dates do not count.
    stamped_date = F.when(F.col("stampSecs").isNotNull(), F.col("sortDate"))
    running = F.when(F.col("stampSecs").isNotNull(), F.max(stamped_date).over(w))
    return df.withColumn(f"{name}K", F.coalesce(F.col("sortDate"), running))


def position(df: DataFrame, scope: list, name: str) -> DataFrame:
    """1-based ``name`` position within ``scope`` by the transaction order."""
    keyed = with_order_key(df, scope, name)
    w = Window.partitionBy(*scope).orderBy(
        F.col(f"{name}K").asc_nulls_first(), F.col("stampSecs").asc_nulls_first(), *file_order()
    )
    return keyed.withColumn(name, F.row_number().over(w)).drop(f"{name}K")


def order_transactions(rows: DataFrame, scope: list) -> DataFrame:
    """``ord``: each row's 1-based position within ``scope``."""
    return position(rows, scope, "ord")


# --------------------------------------------------------------------------
# Validate


def _term_w() -> Window:
    return Window.partitionBy(*POLICY_KEY, "termIdx")


def validate_terms(termed: DataFrame) -> DataFrame:
    """Check each term of the parsed policies and apply the adjustments.

    Step 1 checks how a term opens. Step 2 compares each endorsement or
    cancellation with the next row of its term and either soft-deletes it or
    rejects the policy. Step 3 sweeps cancel-like and declined statuses.
    Terms are visited in order and the first failure decides the policy: a
    step 1 failure skips steps 2 and 3 of that term, a step 2 failure stops
    that scan but step 3 still runs, later terms are untouched.

    Adds ``finalStatus`` (``-delete`` appended on a soft delete), ``softDeleted``,
    ``issueCode``, ``policyReason``, ``policyIssue`` and ``convertible``.
    """
    is_ren = F.col("transType") == P.RENEWAL
    rows = termed.withColumn("_list", F.when(is_ren, F.lit("R")).otherwise(F.lit("T")))
    rows = position(rows, [*POLICY_KEY, "termIdx", "_list"], "pos")
    issued = F.col("status") == P.ISSUED
    tw = _term_w()
    w_list = Window.partitionBy(*POLICY_KEY, "termIdx", "_list").orderBy("pos")

    rows = rows.withColumns(
        {
            "_renewalTerm": F.max(is_ren.cast("int")).over(tw) == 1,
            "_issuedRenewals": F.sum((is_ren & issued).cast("int")).over(tw),
            "_issuedRank": F.sum((is_ren & issued).cast("int")).over(
                w_list.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_nTrans": F.sum((~is_ren).cast("int")).over(tw),
            "_hasNext": F.col("termIdx") < F.col("nTerms") - 1,
            "_nextType": F.lead("transType").over(w_list),
            "_nextIssued": F.lead(issued).over(w_list),
            "_firstType": F.min_by(F.col("transType"), F.when(~is_ren, F.col("pos"))).over(tw),
            "_nbIssued": F.max(
                ((F.col("transType") == P.NEW_BUSINESS) & issued).cast("int")
            ).over(tw) == 1,
        }
    )
    # Step 1, per term; the logged row is the one at which it is detected.
    r = F.col("_renewalTerm")
    none_issued = F.col("_issuedRenewals") == 0
    step1_reason = (
        F.when(r & (F.col("_issuedRenewals") >= 2), F.lit(REASON_MULTI_BOUND))
        .when(r & none_issued & (F.col("_nTrans") > 0), F.lit(REASON_INCOMPLETE_SUB))
        .when(r & none_issued & F.col("_hasNext"), F.lit(REASON_INCOMPLETE_NEXT))
        .when(~r & (F.col("_firstType") != P.NEW_BUSINESS), F.lit(REASON_NO_START))
        .when(~r & ~F.col("_nbIssued") & (F.col("_nTrans") > 1), F.lit(REASON_INCOMPLETE_SUB))
    )
    step1_issue = (
        F.when(r & (F.col("_issuedRenewals") >= 2), F.lit(ISSUE_MULTI_BOUND))
        .when(r & none_issued & (F.col("_nTrans") > 0), F.lit(ISSUE_INCOMPLETE_SUB))
        .when(r & none_issued & F.col("_hasNext"), F.lit(ISSUE_INCOMPLETE_NEXT))
        .when(~r & (F.col("_firstType") != P.NEW_BUSINESS), F.lit(ISSUE_NO_START))
        .when(~r & ~F.col("_nbIssued") & (F.col("_nTrans") > 1), F.lit(ISSUE_INCOMPLETE_SUB))
    )
    step1_row = (
        F.when(r & (F.col("_issuedRenewals") >= 2), is_ren & issued & (F.col("_issuedRank") == 2))
        .when(r, is_ren & (F.col("pos") == 1))
        .otherwise(~is_ren & (F.col("pos") == 1))
    )
    rows = rows.withColumns({"_s1Reason": step1_reason, "_s1Issue": step1_issue, "_s1Row": step1_row})

    # Step 2, per endorsement or cancellation in the term's ordered follow-ons.
    t = F.col("transType")
    ec = (~is_ren) & t.isin(P.ENDORSEMENT, P.CANCELLATION)
    last = F.col("_nextType").isNull()
    same = t == F.col("_nextType")
    cancel = t == P.CANCELLATION
    s2_delete_issue = (
        F.when(ec & last & ~issued & F.col("_hasNext") & (t == P.ENDORSEMENT), F.lit(ISSUE_UNBOUND_LAST_ENDORSE))
        .when(ec & last & ~issued & F.col("_hasNext") & cancel, F.lit(ISSUE_UNBOUND_LAST_CANCEL))
        .when(ec & ~last & same & ~issued & ~F.col("_nextIssued"), F.lit(ISSUE_UNBOUND_SAME_UNISSUED))
        .when(ec & ~last & same & ~issued, F.lit(ISSUE_UNBOUND_SAME_ISSUED))
        .when(ec & ~last & ~same & ~issued, F.lit(ISSUE_UNBOUND_OTHER))
    )
    s2_fail_reason = (
        F.when(ec & ~last & same & issued & cancel, F.lit(REASON_DUP_CANCEL))
        .when(ec & ~last & ~same & issued & cancel, F.lit(REASON_CANCELLED_TERM))
    )
    s2_fail_issue = (
        F.when(ec & ~last & same & issued & cancel, F.lit(ISSUE_DUP_CANCEL))
        .when(ec & ~last & ~same & issued & cancel, F.lit(ISSUE_CANCELLED_TERM))
    )
    rows = rows.withColumns({"_s2Delete": s2_delete_issue, "_s2Reason": s2_fail_reason, "_s2Issue": s2_fail_issue})
    rows = rows.withColumn(
        "_s2FailPos", F.min(F.when(F.col("_s2Reason").isNotNull(), F.col("pos"))).over(tw)
    )
    # First failure of the policy: the least (term, step, position).
    pw = Window.partitionBy(*POLICY_KEY)
    failing_term = F.col("_s1Reason").isNotNull() | F.col("_s2FailPos").isNotNull()
    rows = rows.withColumn("_failTerm", F.min(F.when(failing_term, F.col("termIdx"))).over(pw))
    at_fail = F.col("termIdx") == F.col("_failTerm")
    before_fail = F.col("_failTerm").isNull() | (F.col("termIdx") < F.col("_failTerm"))
    s1_failed_here = at_fail & F.col("_s1Reason").isNotNull()
    s2_applies = before_fail | (at_fail & ~s1_failed_here & (F.col("pos") < F.col("_s2FailPos")) & ~is_ren)
    s3_applies = before_fail | (at_fail & ~s1_failed_here)
    s2_deleted = s2_applies & F.col("_s2Delete").isNotNull()
    status = F.col("status")
    sweep = status.contains("cancel") | (~is_ren & status.contains("declined"))
    nb_cancelled = (t == P.NEW_BUSINESS) & (status == P.CANCELLED)
    s3_created = s3_applies & sweep & nb_cancelled
    s3_deleted = s3_applies & sweep & ~nb_cancelled & ~s2_deleted
    soft = s2_deleted | s3_deleted
    new_status = F.when(s3_created, F.lit(P.CREATED)).otherwise(status)
    issue = F.when(s2_deleted, F.col("_s2Delete")).when(s3_deleted, F.lit(ISSUE_STATUS))
    # The policy's reason and the row that reports it.
    reason_at = F.when(at_fail & F.col("_s1Reason").isNotNull(), F.col("_s1Reason")).when(
        at_fail & (F.col("pos") == F.col("_s2FailPos")) & ~is_ren, F.col("_s2Reason")
    )
    issue_at = F.when(at_fail & F.col("_s1Reason").isNotNull(), F.col("_s1Issue")).when(
        at_fail & (F.col("pos") == F.col("_s2FailPos")) & ~is_ren, F.col("_s2Issue")
    )
    reports = F.when(at_fail & F.col("_s1Reason").isNotNull(), F.col("_s1Row")).otherwise(
        at_fail & (F.col("pos") == F.col("_s2FailPos")) & ~is_ren
    )
    rows = rows.withColumns(
        {
            "softDeleted": soft,
            "finalStatus": F.when(soft, F.concat(new_status, F.lit("-delete"))).otherwise(new_status),
            "issueCode": issue,
            "_reasonHere": F.when(reports, reason_at),
            "_issueHere": F.when(reports, issue_at),
        }
    )
    rows = rows.withColumns(
        {
            "policyReason": F.max("_reasonHere").over(pw),
            "policyIssue": F.max("_issueHere").over(pw),
            "reportsFailure": F.col("_reasonHere").isNotNull(),
        }
    ).withColumn("convertible", F.col("policyReason").isNull())
    return rows.drop(*[c for c in rows.columns if c.startswith("_")])


def term_verdicts(checked: DataFrame) -> DataFrame:
    """One row per policy: its reason and issue code, or convertible."""
    return checked.groupBy(*POLICY_KEY).agg(
        F.max(F.coalesce(F.col("parseReason"), F.col("policyReason"))).alias("reason"),
        F.max(F.coalesce(F.col("parseIssue"), F.col("policyIssue"))).alias("issueCode"),
        F.count(F.lit(1)).alias("rows"),
        F.max("nTerms").alias("terms"),
        F.max("parseReason").isNull().alias("parsed"),
    ).withColumn("convertible", F.col("reason").isNull())


def validate(rows: DataFrame) -> DataFrame:
    """Group, build terms and validate the policies among loaded rows
    (rows with an empty base pass through with ``dupSeq`` 0)."""
    policies = spread_policies(rows.where(F.col("policyBase") != ""))
    termed = build_terms(group_policies(split_duplicates(policies)))
    # Validation runs over every policy in one pass; a policy already rejected
    # while building terms then keeps its status and reports that reason.
    checked = validate_terms(termed)
    rejected = F.col("parseReason").isNotNull()

    def unless_rejected(name: str, value: Column) -> Column:
        return F.when(rejected, value).otherwise(F.col(name))

    return checked.withColumns(
        {
            "finalStatus": unless_rejected("finalStatus", F.col("status")),
            "softDeleted": unless_rejected("softDeleted", F.lit(False)),
            "issueCode": unless_rejected("issueCode", F.col("parseIssue")),
            "policyReason": unless_rejected("policyReason", F.col("parseReason")),
            "policyIssue": unless_rejected("policyIssue", F.col("parseIssue")),
            "reportsFailure": unless_rejected("reportsFailure", F.lit(True)),
            "convertible": unless_rejected("convertible", F.lit(False)),
        }
    )


# --------------------------------------------------------------------------
# Commands


def _cmd(command: str, pass_no: int, status: str | None = None) -> Column:
    return F.struct(
        F.lit(command).alias("command"),
        F.lit(status).cast("string").alias("status"),
        F.lit(pass_no).alias("pass"),
    )


def _rated(status: Column) -> Column:
    return F.when(status != P.CREATED, _cmd("MARK", 2, "Rated"))


def quote_commands(quotes: DataFrame) -> DataFrame:
    """NEW, then Rated unless created, then DECLINE if declined, per standalone quote."""
    status = F.col("status")
    cmds = F.array_compact(
        F.array(
            _cmd("NEW", 1),
            _rated(status),
            F.when(status == P.DECLINED, _cmd("DECLINE", 3)),
        )
    )
    out = quotes.select("*", F.posexplode(cmds).alias("seq", "c"))
    return out.withColumns(
        {"seq": F.col("seq").cast("int"), "command": F.col("c")["command"], "cmdStatus": F.col("c")["status"]}
    ).drop("c")


def link_parent(checked: DataFrame) -> DataFrame:
    """Parent of each follow-on: its term's new business, else the term's
    issued renewal, else the latest-stamped renewal (first in order on ties).
    ``previousLead`` is the same transaction of the term before."""
    is_ren = F.col("transType") == P.RENEWAL
    tw = _term_w()
    nb = F.max(F.when(F.col("transType") == P.NEW_BUSINESS, F.col("portalId"))).over(tw)
    issued_ren = F.min_by(
        F.col("portalId"), F.when(is_ren & (F.col("finalStatus") == P.ISSUED), F.col("pos"))
    ).over(tw)
    latest_ren = F.min_by(
        F.col("portalId"),
        F.when(is_ren, F.struct((-F.col("stampSecs")).alias("s"), F.col("pos").alias("p"))),
    ).over(tw)
    before = Window.partitionBy(*POLICY_KEY).orderBy("termIdx").rangeBetween(Window.unboundedPreceding, -1)
    led = checked.withColumn("_lead", F.coalesce(nb, issued_ren, latest_ren))
    return led.withColumns(
        {
            "parentPortalId": F.when(F.col("isFollowOn"), F.col("_lead")),
            "previousLead": F.max_by("_lead", "termIdx").over(before),
        }
    ).drop("_lead")


def lifecycle_commands(checked: DataFrame) -> DataFrame:
    """Ordered commands for every convertible policy.

    Per term in order: renewals in three passes (RENEW for the first and COPY
    for the rest; DECLINE if declined else Rated unless created; Bound and
    Completed for the first issued one), then new business unless
    soft-deleted (NEW, Rated unless created, Bound and Completed if issued).
    After all terms, surviving follow-ons in policy-wide order: ENDORSE or
    CANCEL, Rated unless created, Bound and Completed if issued.
    """
    conv = link_parent(checked.where(F.col("convertible")))
    is_ren = F.col("transType") == P.RENEWAL
    st = F.col("finalStatus")
    tw = _term_w()
    first_issued = F.min(F.when(is_ren & (st == P.ISSUED), F.col("pos"))).over(tw)
    conv = conv.withColumns(
        {
            "_bind": is_ren & (F.col("pos") == first_issued),
            "_firstRenewal": F.min_by("portalId", F.when(is_ren, F.col("pos"))).over(tw),
        }
    )
    bound = [_cmd("MARK", 3, "Bound"), _cmd("MARK", 3, "Completed")]
    renewal_cmds = F.array(
        F.when(F.col("pos") == 1, _cmd("RENEW", 1)).otherwise(_cmd("COPY", 1)),
        F.when(st == P.DECLINED, _cmd("DECLINE", 2)).otherwise(_rated(st)),
        F.when(F.col("_bind"), bound[0]),
        F.when(F.col("_bind"), bound[1]),
    )
    issued = st == P.ISSUED
    nb_cmds = F.array(
        _cmd("NEW", 4), _rated(st), F.when(issued, bound[0]), F.when(issued, bound[1])
    )
    follow_cmds = F.array(
        F.when(F.col("transType") == P.ENDORSEMENT, _cmd("ENDORSE", 5))
        .when(F.col("transType") == P.CANCELLATION, _cmd("CANCEL", 5)),
        _rated(st), F.when(issued, bound[0]), F.when(issued, bound[1]),
    )
    live_follow = F.col("isFollowOn") & ~F.col("softDeleted")
    known_follow = F.col("transType").isin(P.ENDORSEMENT, P.CANCELLATION)
    followers = position(conv.where(live_follow & known_follow), list(POLICY_KEY), "fpos")
    others = conv.where(~live_follow & ~(F.col("isFollowOn") & ~known_follow)).withColumn(
        "fpos", F.lit(None).cast("int")
    )
    rows = followers.unionByName(others)
    rows = rows.where(is_ren | ~F.col("softDeleted"))
    cmds = F.array_compact(
        F.when(is_ren, renewal_cmds)
        .when(F.col("transType") == P.NEW_BUSINESS, nb_cmds)
        .otherwise(follow_cmds)
    )
    out = rows.select("*", F.posexplode(cmds).alias("k", "c"))
    phase = F.when(F.col("isFollowOn"), 1).otherwise(0)
    order = [
        phase,
        F.when(F.col("isFollowOn"), F.col("fpos")).otherwise(F.col("termIdx")),
        F.when(is_ren, F.col("c")["pass"]).otherwise(F.lit(4)),
        F.col("pos"),
        F.col("k"),
    ]
    w = Window.partitionBy(*POLICY_KEY).orderBy(*order)
    command = F.col("c")["command"]
    source = (
        F.when(command == "RENEW", F.col("previousLead"))
        .when(command == "COPY", F.col("_firstRenewal"))
        .when(command.isin("ENDORSE", "CANCEL"), F.col("parentPortalId"))
    )
    return out.withColumns(
        {
            "seq": (F.row_number().over(w) - 1).cast("int"),
            "command": command,
            "cmdStatus": F.col("c")["status"],
            "noTermNumber": (command == "RENEW") & F.col("convertedPolicy") & (F.col("termIdx") == 0),
            "valuesFrom": F.coalesce(source, F.col("portalId")),
        }
    ).drop("c", "k", "_bind", "_firstRenewal")


def unknown_follow_ons(checked: DataFrame) -> DataFrame:
    """Follow-ons of convertible policies whose type has no lifecycle command."""
    return checked.where(
        F.col("convertible")
        & F.col("isFollowOn")
        & ~F.col("softDeleted")
        & ~F.col("transType").isin(P.ENDORSEMENT, P.CANCELLATION)
    )


def command_payload(commands: DataFrame) -> Column:
    """JSON body of a command; unset (NULL) fields are omitted, '' is kept.

    Values the lifecycle service assigns (risk, term and quote numbers) are
    taken from ``riskId``, ``termNumber`` and ``quoteNumber`` when present.
    Commands that open a quote (RENEW, ENDORSE, CANCEL) send an empty quote number.
    """
    cmd = F.col("command")
    is_new = cmd == "NEW"
    no_term = F.col("noTermNumber") if "noTermNumber" in commands.columns else F.lit(False)

    def col(name: str) -> Column:
        return F.col(name) if name in commands.columns else F.lit(None).cast("string")

    t = F.lit(True)
    body = F.struct(
        F.col("portalId").alias("id"),
        F.when(is_new | no_term, F.col("LOB")).alias("lob"),
        F.when(is_new, F.col("acctName")).alias("insuredName"),
        F.when(~is_new & ~no_term, col("riskId")).alias("riskId"),
        F.when(~is_new & ~no_term, F.when(cmd.isin("RENEW", "ENDORSE", "CANCEL"), F.lit("")).otherwise(col("quoteNumber")))
        .alias("quoteNumber"),
        F.when(no_term, t).alias("convertedPolicyInd"),
        F.when(is_new | no_term, t).alias("migratePolicyInd"),
        F.when(cmd == "MARK", F.col("cmdStatus")).alias("transactionStatus"),
        F.when(~is_new & ~no_term, col("termNumber")).alias("termNumber"),
        F.when(
            F.col("cmdStatus") == "Completed",
            F.coalesce(F.date_format(F.col("transEff"), "yyyy-MM-dd"), F.lit("0001-01-01")),
        ).alias("transactionEffectiveDate"),
        F.when(cmd == "COPY", F.lit("quoteCopyToSame")).alias("quoteCopyOption"),
    )
    return F.to_json(body)


# --------------------------------------------------------------------------
# Recorded lifecycle state


STATE_FIELDS = (
    "riskId", "transactionType", "termNumber", "transactionNumber", "transactionStatus",
    "active", "inactiveReason", "allowableActions",
)


def state_items(responses: DataFrame) -> DataFrame:
    """One row per item of each recorded reply, with its reply order and position."""
    return responses.select("callSeq", F.posexplode("data").alias("pos", "item")).select(
        "callSeq", F.col("pos").cast("int").alias("pos"), "item"
    )


def view_flag(item: Column) -> Column:
    """Visible in the policy view: active and not a deletion, or a new business
    or renewal that was declined, lost or expired."""
    active = F.coalesce(item["active"], F.lit(False))
    first = active & (F.coalesce(item["transactionType"], F.lit("")) != "Deletion")
    second = item["transactionType"].isin("New Business", "Renewal") & item["inactiveReason"].isin(
        "Declined", "Lost", "Expired"
    )
    return first | F.coalesce(second, F.lit(False))


def latest_state(responses: DataFrame) -> DataFrame:
    """Latest item per transaction id over all replies (by reply order, then
    position); the quote number is the last non-empty one. An aggregate, so
    partial results combine before the shuffle."""
    items = state_items(responses)
    order = F.struct(F.col("callSeq"), F.col("pos"))
    qn = F.col("item")["quoteNumber"]
    latest = items.groupBy(F.col("item")["portalId"].alias("portalId")).agg(
        F.max_by(F.col("item"), order).alias("item"),
        F.max_by(qn, F.when(qn.isNotNull() & (qn != ""), order)).alias("quoteNumber"),
    )
    return latest.select(
        "portalId",
        *[F.col("item")[f].alias(f) for f in STATE_FIELDS[:1]],
        "quoteNumber",
        *[F.col("item")[f].alias(f) for f in STATE_FIELDS[1:]],
        view_flag(F.col("item")).alias("policyView"),
    )


def was_issued() -> Column:
    """The extract's own status says that the transaction took effect."""
    return F.coalesce(F.col("transStatus").isin(P.ISSUED, P.BOUND), F.lit(False))


#: Statuses an issued transaction is taken through, in order.
COMPLETION_STATUSES = ("Rated", "Bound", "Completed")


def completion_calls(txns: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calls that still take issued transactions to ``Completed``, and the transactions without numbers.

    ``state`` is the latest recorded state. A call needs its risk and term number, so transactions
    lacking one are returned apart. The rest get one call per status after the recorded one.
    """
    issued = txns.where(was_issued() & (F.col("portalId") != ""))
    issued = issued.select("portalId", P.date_value(F.col("transEffDate")).alias("transEff")).distinct()
    known = issued.join(state.select("portalId", "riskId", "termNumber", "quoteNumber", "transactionStatus"), "portalId", "left")
    numbered = F.coalesce((F.col("riskId") != "") & (F.col("termNumber") != ""), F.lit(False))
    done = F.coalesce(F.array_position(F.lit(list(COMPLETION_STATUSES)), F.col("transactionStatus")), F.lit(0))
    steps = F.array(*[F.struct(F.lit(i).alias("seq"), F.lit(s).alias("cmdStatus")) for i, s in enumerate(COMPLETION_STATUSES)])
    calls = known.where(numbered).select(
        "portalId", "transEff", "riskId", "termNumber", F.coalesce("quoteNumber", F.lit("")).alias("quoteNumber"),
        F.lit("MARK").alias("command"), F.lit(None).cast("string").alias("LOB"), F.lit(None).cast("string").alias("acctName"),
        F.inline(F.filter(steps, lambda step: step["seq"] >= done)),
    )
    return calls.withColumn("payload", command_payload(calls)), known.where(~numbered).select("portalId", "transEff")


def migration_problems(txns: DataFrame, state: DataFrame) -> DataFrame:
    """Transactions on which the extract and the latest recorded state disagree, with the first problem.

    ``unknown``: recorded, but not in the extract. For issued ones: ``missing`` (nothing recorded),
    ``wrong type``, ``not completed``.
    """
    extract = txns.where(F.col("portalId") != "").groupBy("portalId").agg(
        F.max(was_issued()).alias("issued"),
        F.collect_set(F.when(was_issued(), F.lower("transType"))).alias("types"),
    )
    recorded = state.where(F.col("portalId") != "").select(
        "portalId", F.lower("transactionType").alias("type"), "transactionStatus", F.lit(True).alias("recorded")
    )
    problem = F.when(F.col("issued").isNull(), F.lit("unknown")).when(
        F.col("issued"),
        F.when(F.col("recorded").isNull(), F.lit("missing"))
        .when(~F.coalesce(F.array_contains("types", F.col("type")), F.lit(False)), F.lit("wrong type"))
        .when(~F.col("transactionStatus").eqNullSafe("Completed"), F.lit("not completed")),
    )
    both = extract.join(recorded, "portalId", "full").select("portalId", problem.alias("problem"))
    return both.where(F.col("problem").isNotNull())
