"""Policy migration jobs over a folder of input tables (``policy_txns``,
``policy_id_lists``, ``policy_overrides``, ``lifecycle_responses``,
``prior_report``, ``quote_docs``).

The transaction table carries ``lineNo``, its line position in the source
extract, which serves as the file order (``rowSeq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import policy as P
from quarry.operators import policy as ops
from quarry.operators import policy_book as book
from quarry.plans import policy as plans
from quarry.session import new_work_dir, stored, use_utc
from quarry.sources import policy as io
from quarry.sources.tables import numbered, read_table


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "policy_txns").withColumn("rowSeq", F.col("lineNo"))


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_id_lists")


def _overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_overrides")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lifecycle_responses")


def _migration(spark: SparkSession, tables_dir: str) -> plans.Migration:
    return plans.run_migration(_txns(spark, tables_dir), _lists(spark, tables_dir), _overrides(spark, tables_dir))


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_state(_responses(spark, tables_dir))


# ---------------------------------------------------------------- load phase


def policy_filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are whole, have an id and are not on the drop list."""
    drop = ops.id_list(_lists(spark, tables_dir), "drop")
    return ops.filter_rows(_txns(spark, tables_dir), drop).select("portalId", "lineNo")


def policy_read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table written as the positional CSV extract (short
    lines for rows with null fields) and read back; short lines are
    quarantined with their position to a new folder."""
    root = new_work_dir(spark, "txn-extract")
    io.write_transactions(read_table(spark, tables_dir, "policy_txns"), f"{root}/extract")
    rows, short = io.read_transactions(spark, f"{root}/extract")
    short.write.mode("errorifexists").parquet(f"{root}/short-lines")
    return rows


def policy_read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct already processed ids from the history list."""
    return io.read_history(_lists(spark, tables_dir))


def policy_skip_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose id is not in the history list; the skipped ones are counted
    into a one-row table written beside the run."""
    txns = _txns(spark, tables_dir)
    history = io.read_history(_lists(spark, tables_dir))
    kept = ops.skip_processed(txns, history)
    skipped = txns.join(history, "portalId", "left_semi").agg(F.count(F.lit(1)).alias("skippedRows"))
    skipped.write.parquet(new_work_dir(spark, "skip-counts"))
    return kept.select("portalId", "lineNo")


def policy_normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original status and effective date, and the status with bound as issued."""
    out = ops.normalize_status(_txns(spark, tables_dir))
    return out.select("portalId", "lineNo", "origStatus", "origEffDate", "status")


def policy_split_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with whether it is on the exclusion list."""
    exclude = ops.id_list(_lists(spark, tables_dir), "exclude", keep_empty=True)
    return ops.mark_excluded(_txns(spark, tables_dir), exclude).select("portalId", "lineNo", "excluded")


def policy_apply_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective date text and status after corrections by id."""
    rows = ops.apply_overrides(ops.normalize_status(_txns(spark, tables_dir)), _overrides(spark, tables_dir))
    return rows.select("portalId", "lineNo", "effDate", "status")


def policy_clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction and date column: raw text, state and date.
    Rows with an invalid date are also written to a quarantine folder."""
    txns = _txns(spark, tables_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in P.DATE_COLUMNS])
    cells = txns.select("portalId", "lineNo", F.inline(pairs))
    out = cells.select(
        "portalId", "lineNo", "column", "raw",
        P.date_state(F.col("raw")).alias("state"),
        P.date_value(F.col("raw")).alias("value"),
    )
    out.where(F.col("state") == P.INVALID).withColumn("reason", F.lit("invalid date")).write.parquet(
        new_work_dir(spark, "date-quarantine")
    )
    return out


def policy_clean_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stamp, state and instant per transaction; invalid ones quarantined."""
    out = _txns(spark, tables_dir).select(
        "portalId", "lineNo", F.col("transStamp").alias("raw"),
        P.stamp_state(F.col("transStamp")).alias("state"),
        P.stamp_value(F.col("transStamp")).alias("stamp"),
    )
    out.where(F.col("state") == P.INVALID).withColumn("reason", F.lit("invalid stamp")).write.parquet(
        new_work_dir(spark, "stamp-quarantine")
    )
    return out


def policy_derive_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy base of every transaction."""
    return _txns(spark, tables_dir).select("portalId", "lineNo", P.policy_base(F.col("policyNum")).alias("policyBase"))


def policy_sort_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort date: the cleaned transaction effective date."""
    return _txns(spark, tables_dir).select("portalId", "lineNo", P.date_value(F.col("transEffDate")).alias("sortDate"))


def policy_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of the effective date and the stamp."""
    return _txns(spark, tables_dir).select(
        "portalId", "lineNo",
        P.format_date(P.date_value(F.col("effDate"))).alias("effDateText"),
        P.format_stamp(P.stamp_value(F.col("transStamp"))).alias("stampText"),
    )


def _load(spark: SparkSession, tables_dir: str) -> ops.Loaded:
    return ops.load_transactions(_txns(spark, tables_dir), _lists(spark, tables_dir), _overrides(spark, tables_dir))


def policy_load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load phase: every input row with where it went (processed, excluded,
    skipped or dropped), its cleaned values and the columns that could not be read."""
    loaded = _load(spark, tables_dir)
    cols = ["portalId", "lineNo", "policyBase", "status", "eff", "transEff", "stamp", "invalidColumns"]
    left_out = loaded.routed.where(F.col("outcome").isin("skipped", "dropped")).select("portalId", "lineNo", "outcome")
    return (
        loaded.rows.select(*cols, F.lit("processed").alias("outcome"))
        .unionByName(loaded.excluded.select(*cols, F.lit("excluded").alias("outcome")))
        .unionByName(left_out, allowMissingColumns=True)
    )


# ---------------------------------------------------------------- grouping and terms


def _policy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows with an id and a non-empty policy base."""
    txns = _txns(spark, tables_dir).withColumn("policyBase", P.policy_base(F.col("policyNum")))
    return txns.where((F.col("portalId") != "") & (F.col("policyBase") != ""))


def policy_split_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate new business, by file order, split into one-row policies."""
    return ops.split_duplicates(_policy_rows(spark, tables_dir)).select("portalId", "lineNo", "policyBase", "dupSeq")


def policy_order_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each transaction within its policy base by the repeatable
    transaction order (sort date where dated, else by stamp)."""
    raw = F.col("transEffDate")
    dated = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(raw, "yyyy-MM-dd"))
    signed = F.when(F.col("transStamp").rlike(r"^[+-]?[0-9]+\z"), F.col("transStamp").try_cast("bigint"))
    rows = _policy_rows(spark, tables_dir).withColumns({"sortDate": dated, "stampSecs": signed})
    ordered = ops.order_transactions(rows, ["policyBase"])
    return ordered.select("policyBase", "portalId", "lineNo", F.col("ord").cast("int").alias("ord"))


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.validate(_load(spark, tables_dir).rows)


def _grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.group_policies(ops.split_duplicates(_load(spark, tables_dir).rows.where(F.col("policyBase") != "")))


def policy_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies with their first term date and missing-date rejection."""
    return _grouped(spark, tables_dir).groupBy(*ops.POLICY_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("firstTermEffDate").alias("firstTermEffDate"),
        F.max("missingEff").alias("missingEffDate"),
    )


def policy_backdate_new_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New business rows with their effective date before and after back-dating."""
    moved = ops.backdate_new_business(_grouped(spark, tables_dir).withColumn("origEffParsed", F.col("eff")))
    return moved.where(F.col("transType") == P.NEW_BUSINESS).select(
        *ops.POLICY_KEY, "portalId", "lineNo", F.col("origEffParsed").alias("effDate"),
        F.col("eff").alias("termEffDate"), "firstTermEffDate",
    )


def policy_build_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term of each parsed policy: index, date, kind and size."""
    c = _checked(spark, tables_dir).where(F.col("parseReason").isNull())
    return c.groupBy(*ops.POLICY_KEY, "termIdx").agg(
        F.min("termDate").alias("termEffDate"),
        F.max((F.col("transType") == P.NEW_BUSINESS).cast("int")).cast("boolean").alias("newBusiness"),
        F.count_if(F.col("transType") == P.RENEWAL).alias("renewals"),
        F.count_if(F.col("isFollowOn")).alias("followOns"),
        F.first("convertedPolicy").alias("convertedPolicy"),
    )


def policy_merge_quote_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewals with their own date and the term date they end up in."""
    c = _checked(spark, tables_dir).where(F.col("transType") == P.RENEWAL)
    return c.select(*ops.POLICY_KEY, "portalId", "lineNo", "status", F.col("eff").alias("effDate"), "termDate", "termIdx")


def policy_order_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term order per parsed policy; a leading renewal term marks a converted policy."""
    return policy_build_terms(spark, tables_dir).select(
        *ops.POLICY_KEY, "termIdx", "termEffDate", "newBusiness", "convertedPolicy"
    )


def policy_assign_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-ons with the term they join (NULL when none starts before them)."""
    c = _checked(spark, tables_dir).where(F.col("isFollowOn"))
    return c.select(*ops.POLICY_KEY, "portalId", "lineNo", "transType", F.col("eff").alias("effDate"), "termIdx",
                    "parseReason")


def policy_validate_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every processed policy row after validation: position in its term,
    final status, soft delete and issue code, and the policy's verdict."""
    c = _checked(spark, tables_dir)
    return c.select(*ops.POLICY_KEY, "termIdx", "pos", "portalId", "lineNo", "transType", "status", "finalStatus",
                    "softDeleted", "issueCode", F.coalesce("parseReason", "policyReason").alias("reason"),
                    "convertible")


def policy_sequence_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endorsements and cancellations with the outcome of the next-row rules."""
    c = _checked(spark, tables_dir).where(F.col("transType").isin(P.ENDORSEMENT, P.CANCELLATION))
    return c.select(*ops.POLICY_KEY, "termIdx", "pos", "portalId", "lineNo", "transType", "status", "softDeleted",
                    "issueCode", "reportsFailure", "policyReason")


def policy_status_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose status the sweep rewrote or soft-deleted."""
    c = _checked(spark, tables_dir).where(
        (F.col("finalStatus") != F.col("status")) & F.col("parseReason").isNull()
    )
    return c.select(*ops.POLICY_KEY, "termIdx", "portalId", "lineNo", "transType", "status", "finalStatus", "issueCode")


def policy_term_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy verdict, plus the soft-deleted rows with their issue codes."""
    c = stored(
        _checked(spark, tables_dir).select(
            *ops.POLICY_KEY, "portalId", "softDeleted", "issueCode", "parseReason", "policyReason", "parseIssue",
            "policyIssue", "nTerms",
        ),
        "policy-verdicts",
    )
    verdicts = ops.term_verdicts(c).select(
        *ops.POLICY_KEY, F.lit(None).cast("string").alias("portalId"), "reason", "issueCode", "convertible"
    )
    soft = c.where(F.col("softDeleted")).select(
        *ops.POLICY_KEY, "portalId", F.lit(None).cast("string").alias("reason"), "issueCode",
        F.lit(None).cast("boolean").alias("convertible"),
    )
    return verdicts.unionByName(soft)


def policy_write_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and adjusted transactions written to one output per issue code; read back."""
    m = _migration(spark, tables_dir)
    out = plans.issues(m, ops.unknown_follow_ons(m.checked))
    path = new_work_dir(spark, "policy-issues")
    io.write_issues(out, path)
    return spark.read.schema(out.schema).parquet(path)


def policy_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one migration run."""
    return plans.run_counts(_load(spark, tables_dir))


# ---------------------------------------------------------------- commands


def _standalone_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _txns(spark, tables_dir).withColumn("policyBase", P.policy_base(F.col("policyNum")))
    return txns.where(
        (F.col("portalId") != "") & (F.col("transType") == P.NEW_BUSINESS) & (F.col("policyBase") == "")
    )


def policy_standalone_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New business with no policy base."""
    return _standalone_quotes(spark, tables_dir).select("portalId", "lineNo", "policyNum", "transStatus")


def policy_quote_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NEW, Rated unless created, DECLINE if declined, per distinct standalone quote."""
    quotes = _standalone_quotes(spark, tables_dir).drop("lineNo", "rowSeq").distinct()
    cmds = ops.quote_commands(quotes.withColumn("status", F.col("transStatus")))
    return cmds.select("portalId", "seq", "command", F.col("cmdStatus").alias("status"))


def policy_command_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON body of the NEW command of every standalone quote row."""
    quotes = _standalone_quotes(spark, tables_dir).withColumns(
        {"command": F.lit("NEW"), "cmdStatus": F.lit(None).cast("string"), "noTermNumber": F.lit(False),
         "transEff": F.lit(None).cast("date")}
    )
    return quotes.select("portalId", "lineNo", ops.command_payload(quotes).alias("payload"))


def policy_link_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent transaction of each follow-on of the convertible policies."""
    linked = ops.link_parent(_checked(spark, tables_dir).where(F.col("convertible")))
    return linked.where(F.col("isFollowOn")).select(*ops.POLICY_KEY, "termIdx", "portalId", "lineNo", "parentPortalId")


def policy_lifecycle_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command outbox of every convertible policy and standalone quote."""
    out = plans.outbox(_migration(spark, tables_dir), _state(spark, tables_dir))
    return out.select(*ops.POLICY_KEY, "seq", "portalId", "command", F.col("cmdStatus").alias("status"),
                      "parentPortalId", "payload")


# ---------------------------------------------------------------- state and report


def policy_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest recorded lifecycle state per transaction id."""
    return _state(spark, tables_dir).drop("policyView")


def policy_view_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy-view visibility of every recorded state item."""
    items = ops.state_items(_responses(spark, tables_dir))
    return items.select("callSeq", "pos", F.col("item")["portalId"].alias("portalId"),
                        ops.view_flag(F.col("item")).alias("view"))


def policy_compare_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the earlier report's allowed actions match the latest state's."""
    checks = io.read_previous(read_table(spark, tables_dir, "prior_report"))
    state = _state(spark, tables_dir)
    j = checks.select("portalId", F.col("allowableActions").alias("old")).join(
        state.select("portalId", F.col("allowableActions").alias("new")), "portalId", "inner"
    )
    old = F.when(F.col("old") == "", F.array().cast("array<string>")).otherwise(F.split(F.col("old"), ",", -1))
    new = F.coalesce(F.col("new"), F.array().cast("array<string>"))
    return j.select(
        "portalId",
        F.size(old).cast("int").alias("oldCount"),
        F.size(new).cast("int").alias("newCount"),
        plans.compare_actions(F.col("old"), F.col("new")).alias("match"),
    )


def policy_conversion_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion status and reason of every reported transaction."""
    m = _migration(spark, tables_dir)
    rows = plans.conversion_status(plans.report_rows(m), _state(spark, tables_dir))
    return rows.select("portalId", "rowSeq", "convStatus", "failReason")


def policy_union_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows not soft-deleted plus excluded rows."""
    m = _migration(spark, tables_dir)
    return plans.migration_report(m, _state(spark, tables_dir)).drop("reportKey")


def policy_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report in its deterministic order, with the 1-based position."""
    m = _migration(spark, tables_dir)
    report = plans.migration_report(m, _state(spark, tables_dir))
    return numbered(plans.order_report(report), "line").select("line", *io.REPORT_COLUMNS)


def policy_migration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole migration: the 30-column report written as CSV and read back."""
    m = _migration(spark, tables_dir)
    report = plans.order_report(plans.migration_report(m, _state(spark, tables_dir)))
    path = new_work_dir(spark, "migration-report")
    io.write_report(report, path)
    return io.read_report(spark, path)


def policy_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level differences between this run's report and the earlier one."""
    m = _migration(spark, tables_dir)
    state = _state(spark, tables_dir)
    report = plans.migration_report(m, state)
    checks = io.read_previous(read_table(spark, tables_dir, "prior_report"))
    return plans.reconcile(report, state, checks)


def policy_read_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier report's latest line per id, ten compared fields."""
    return io.read_previous(read_table(spark, tables_dir, "prior_report"))


def policy_write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier report written as CSV in line order and read back."""
    prior = read_table(spark, tables_dir, "prior_report").orderBy("lineNo")
    path = new_work_dir(spark, "report-roundtrip")
    io.write_report(prior, path)
    return io.read_report(spark, path)


def policy_document_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, status and key count of each quote document; kept documents are
    written as (id, json) to a new folder."""
    docs = io.classify_documents(read_table(spark, tables_dir, "quote_docs"))
    io.write_documents(docs.where(F.col("status") == "ok"), new_work_dir(spark, "quote-docs"))
    return docs.select("portalId", "size", "status", "keys")


def policy_patch_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote documents of converted transactions with four keys repaired, written to a new folder and read back."""
    m = _migration(spark, tables_dir)
    state = _state(spark, tables_dir)
    docs = io.classify_documents(read_table(spark, tables_dir, "quote_docs")).where(F.col("status") == "ok")
    rows = m.checked.unionByName(m.non_policies, allowMissingColumns=True)
    path = new_work_dir(spark, "patched-documents")
    io.write_documents(plans.patch_documents(docs.select("portalId", "doc"), rows, state, "lifecycleState"), path)
    return spark.read.parquet(path)


def policy_strict_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line at which a strict load stops: the first that is short or has an invalid date or stamp."""
    return ops.first_bad_line(_txns(spark, tables_dir), _lists(spark, tables_dir)).withColumnRenamed("rowSeq", "lineNo")


def policy_completion_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls still needed to complete issued transactions after a stopped run. Transactions
    without recorded numbers are written to a new folder."""
    calls, unnumbered = ops.completion_calls(_txns(spark, tables_dir), _state(spark, tables_dir))
    unnumbered.write.parquet(new_work_dir(spark, "unnumbered-transactions"))
    eff = F.coalesce(F.date_format("transEff", "yyyy-MM-dd"), F.lit("0001-01-01"))
    return calls.select("portalId", eff.alias("effDate"), "seq", F.col("cmdStatus").alias("status"), "payload")


def policy_verify_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issued transactions that the lifecycle service lacks, mistypes or has not completed, and
    transactions that only the service knows."""
    return ops.migration_problems(_txns(spark, tables_dir), _state(spark, tables_dir))


def policy_strict_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction types without a lifecycle command. Commands are written, to a new folder, only if there are none."""
    found = plans.strict_outbox(
        _txns(spark, tables_dir), _lists(spark, tables_dir), _overrides(spark, tables_dir), _state(spark, tables_dir),
        new_work_dir(spark, "strict-outbox"),
    )
    return found.withColumnRenamed("firstRow", "firstLine")


def policy_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies in force on the first day of each month, by line of business."""
    return book.in_force(_txns(spark, tables_dir))


def policy_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history that each transaction id belongs to, across policy numbers and previous transactions."""
    return book.histories(_txns(spark, tables_dir))


def policy_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store after a migration: converted documents patched, all others as they were, each with its outcome."""
    docs = io.classify_documents(read_table(spark, tables_dir, "quote_docs"))
    patched = plans.patch_store(docs, _txns(spark, tables_dir), _responses(spark, tables_dir))
    return io.write_document_store(patched, new_work_dir(spark, "document-store"))


# DuckDB statements over the input tables (registered as views under their
# names, session time zone UTC) stating what some of these jobs return; the
# tests compare the jobs with them.

_TEXT = ", ".join(ops.TEXT_COLUMNS)
_TIE_SQL = ", ".join(f"{c} NULLS FIRST" for c in ops.TIE_BREAK)


def _date_parts_sql(raw: str) -> str:
    """Year, month and day text of a raw date, padded as the cleaning rules say."""
    parts = f"string_split({raw}, CASE WHEN contains({raw}, '-') THEN '-' ELSE '/' END)"
    return (
        f"CASE WHEN len({parts}[1]) = 2 THEN '20' || {parts}[1] ELSE {parts}[1] END",
        f"CASE WHEN len({parts}[2]) = 1 THEN '0' || {parts}[2] ELSE {parts}[2] END",
        f"CASE WHEN len({parts}[3]) = 1 THEN '0' || {parts}[3] ELSE {parts}[3] END",
        parts,
    )


def _date_state_sql(raw: str) -> str:
    y, m, d, parts = _date_parts_sql(raw)
    return f"""CASE WHEN {raw} IS NULL OR {raw} IN ('', 'Invalid date') OR len({parts}) <> 3 THEN 'missing'
      WHEN len({y}) = 4 AND starts_with({y}, '20') AND len({m}) = 2 AND len({d}) = 2
       AND regexp_full_match({y} || {m} || {d}, '[0-9]{{8}}')
       AND try_strptime({y} || {m} || {d}, '%Y%m%d') IS NOT NULL THEN 'ok'
      ELSE 'invalid' END"""


def _date_value_sql(raw: str) -> str:
    y, m, d, _ = _date_parts_sql(raw)
    return f"CASE WHEN ({_date_state_sql(raw)}) = 'ok' THEN CAST(try_strptime({y} || {m} || {d}, '%Y%m%d') AS DATE) END"


def _stamp_secs_sql(raw: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') AND TRY_CAST({raw} AS BIGINT) >= {P.STAMP_MIN} "
        f"AND TRY_CAST({raw} AS BIGINT) < {P.STAMP_END} THEN TRY_CAST({raw} AS BIGINT) END"
    )


def _base_sql(col: str) -> str:
    return f"coalesce(regexp_extract({col}, '(?s)^(.*)-[^-]*$', 1), '')"


def _ids_sql(name: str) -> str:
    return f"SELECT DISTINCT split_part(portalId, ',', 1) AS id FROM policy_id_lists WHERE listName = '{name}'"


APPLY_OVERRIDES_SQL = """
SELECT t.portalId, t.lineNo, coalesce(o.effDate, t.effDate) AS effDate,
  coalesce(o.transStatus, CASE WHEN t.transStatus = 'bound' THEN 'issued' ELSE t.transStatus END) AS status
FROM policy_txns t LEFT JOIN policy_overrides o USING (portalId)
"""

CLEAN_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT portalId, lineNo, '{c}' AS column, {c} AS raw, {_date_state_sql(c)} AS state, "
    f"{_date_value_sql(c)} AS value FROM policy_txns"
    for c in P.DATE_COLUMNS
)

CLEAN_TIMESTAMPS_SQL = f"""
SELECT portalId, lineNo, transStamp AS raw,
  CASE WHEN ({_stamp_secs_sql('transStamp')}) IS NOT NULL THEN 'ok' ELSE 'invalid' END AS state,
  to_timestamp({_stamp_secs_sql('transStamp')}) AS stamp
FROM policy_txns
"""

DERIVE_KEYS_SQL = f"SELECT portalId, lineNo, {_base_sql('policyNum')} AS policyBase FROM policy_txns"

FILTER_ROWS_SQL = f"""
SELECT portalId, lineNo FROM policy_txns
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ops.TEXT_COLUMNS)} AND portalId <> ''
  AND portalId NOT IN ({_ids_sql('drop')})
"""

FORMAT_REPORT_SQL = f"""
SELECT portalId, lineNo,
  coalesce(strftime({_date_value_sql('effDate')}, '%Y-%m-%d'), 'N/A') AS effDateText,
  coalesce(strftime(to_timestamp({_stamp_secs_sql('transStamp')}), '%Y-%m-%d %H:%M:%S'), 'N/A') AS stampText
FROM policy_txns
"""

NORMALIZE_STATUS_SQL = """
SELECT portalId, lineNo, transStatus AS origStatus, effDate AS origEffDate,
  CASE WHEN transStatus = 'bound' THEN 'issued' ELSE transStatus END AS status
FROM policy_txns
"""

READ_HISTORY_SQL = f"SELECT id AS portalId FROM ({_ids_sql('history')}) WHERE id <> ''"

READ_PREVIOUS_SQL = """
SELECT portalId, termNumber, transactionType, transactionNumber, transactionStatus, quoteNumber, active,
  inactiveReason, allowableActions, convStatus, failReason
FROM (SELECT *, row_number() OVER (PARTITION BY portalId ORDER BY lineNo DESC) AS n
      FROM prior_report WHERE portalId <> '')
WHERE n = 1
"""

SKIP_PROCESSED_SQL = f"""
SELECT portalId, lineNo FROM policy_txns
WHERE portalId NOT IN (SELECT portalId FROM ({READ_HISTORY_SQL}))
"""

SORT_DATE_SQL = f"SELECT portalId, lineNo, {_date_value_sql('transEffDate')} AS sortDate FROM policy_txns"

SPLIT_DUPLICATES_SQL = f"""
WITH r AS (SELECT *, {_base_sql('policyNum')} AS policyBase FROM policy_txns
           WHERE portalId <> '')
SELECT portalId, lineNo, policyBase,
  CAST(CASE WHEN transType = 'new business'
       THEN row_number() OVER (PARTITION BY policyBase, transType = 'new business'
                               ORDER BY lineNo, {_TIE_SQL}) - 1
       ELSE 0 END AS INTEGER) AS dupSeq
FROM r WHERE policyBase <> ''
"""

SPLIT_EXCLUDED_SQL = f"""
SELECT portalId, lineNo, portalId IN ({_ids_sql('exclude')}) AS excluded FROM policy_txns
"""

STANDALONE_QUOTES_SQL = f"""
SELECT portalId, lineNo, policyNum, transStatus FROM policy_txns
WHERE portalId <> '' AND transType = 'new business' AND {_base_sql('policyNum')} = ''
"""

QUOTE_COMMANDS_SQL = f"""
WITH q AS (SELECT DISTINCT {_TEXT} FROM policy_txns
           WHERE portalId <> '' AND transType = 'new business' AND {_base_sql('policyNum')} = '')
SELECT portalId, 0 AS seq, 'NEW' AS command, NULL AS status FROM q
UNION ALL
SELECT portalId, 1, 'MARK', 'Rated' FROM q WHERE transStatus <> 'created'
UNION ALL
SELECT portalId, CASE WHEN transStatus <> 'created' THEN 2 ELSE 1 END, 'DECLINE', NULL FROM q
WHERE transStatus = 'declined'
"""

VIEW_FLAG_SQL = """
WITH i AS (SELECT callSeq, CAST(n - 1 AS INTEGER) AS pos, data[n] AS item
           FROM (SELECT callSeq, data, unnest(generate_series(1, len(data))) AS n FROM lifecycle_responses))
SELECT callSeq, pos, item.portalId AS portalId,
  coalesce(item.active, false) AND item.transactionType IS DISTINCT FROM 'Deletion'
  OR coalesce(item.transactionType IN ('New Business', 'Renewal')
              AND item.inactiveReason IN ('Declined', 'Lost', 'Expired'), false) AS view
FROM i
"""

_ITEMS_SQL = """
SELECT callSeq, n AS pos, data[n] AS item
FROM (SELECT callSeq, data, unnest(generate_series(1, len(data))) AS n FROM lifecycle_responses)
"""

LATEST_STATE_SQL = f"""
WITH i AS ({_ITEMS_SQL}),
l AS (SELECT item.portalId AS portalId, arg_max(item, (callSeq, pos)) AS item FROM i GROUP BY 1),
q AS (SELECT item.portalId AS portalId, arg_max(item.quoteNumber, (callSeq, pos)) AS quoteNumber
      FROM i WHERE item.quoteNumber <> '' GROUP BY 1)
SELECT l.portalId, item.riskId AS riskId, q.quoteNumber, item.transactionType AS transactionType,
  item.termNumber AS termNumber, item.transactionNumber AS transactionNumber,
  item.transactionStatus AS transactionStatus, item.active AS active, item.inactiveReason AS inactiveReason,
  item.allowableActions AS allowableActions
FROM l LEFT JOIN q USING (portalId)
"""

COMPARE_ACTIONS_SQL = f"""
WITH o AS (SELECT portalId, CASE WHEN allowableActions = '' THEN []::VARCHAR[]
                                 ELSE string_split(allowableActions, ',') END AS old
           FROM ({READ_PREVIOUS_SQL})),
n AS (SELECT portalId, coalesce(allowableActions, []::VARCHAR[]) AS new FROM ({LATEST_STATE_SQL}))
SELECT portalId, CAST(len(old) AS INTEGER) AS oldCount, CAST(len(new) AS INTEGER) AS newCount,
  len(old) = len(new) AND len(list_filter(old, lambda a: NOT list_contains(new, a))) = 0 AS match
FROM o JOIN n USING (portalId)
"""

WRITE_REPORT_SQL = f"SELECT {', '.join(io.REPORT_COLUMNS)} FROM prior_report"

READ_TRANSACTIONS_SQL = f"""
SELECT {_TEXT}, rowSeq FROM (
  SELECT *, row_number() OVER (ORDER BY lineNo, {', '.join(f'{c} NULLS FIRST' for c in ops.TEXT_COLUMNS)}) - 1 AS rowSeq
  FROM policy_txns)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ops.TEXT_COLUMNS)}
"""

ORDER_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT *, {_base_sql('policyNum')} AS policyBase,
    CASE WHEN regexp_full_match(transEffDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(transEffDate, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(transStamp, '[+-]?[0-9]+') THEN TRY_CAST(transStamp AS BIGINT) END AS s
  FROM policy_txns WHERE portalId <> ''),
k AS (
  SELECT r1.*, CASE WHEN r1.d IS NOT NULL THEN r1.d WHEN r1.s IS NULL THEN NULL
    ELSE (SELECT max(r2.d) FROM r r2 WHERE r2.policyBase = r1.policyBase AND r2.s <= r1.s) END AS k
  FROM r r1 WHERE r1.policyBase <> '')
SELECT policyBase, portalId, lineNo,
  CAST(row_number() OVER (PARTITION BY policyBase ORDER BY k NULLS FIRST, s NULLS FIRST, lineNo, {_TIE_SQL})
       AS INTEGER) AS ord
FROM k
"""

DOCUMENT_IO_SQL = f"""
SELECT portalId, size, status, CASE WHEN status = 'ok' THEN CAST(len(json_keys(doc)) AS INTEGER) END AS keys
FROM (
  SELECT portalId, doc, strlen(doc) AS size,
    CASE WHEN strlen(doc) >= {io.MAX_DOCUMENT_BYTES} THEN 'too large'
         WHEN NOT coalesce(json_valid(doc), false) OR json_type(doc) <> 'OBJECT' THEN 'unparsable'
         ELSE 'ok' END AS status
  FROM quote_docs)
"""

_BAD_VALUE_SQL = "\n".join(
    f"WHEN ({state}) = 'invalid' THEN {{'column': '{c}', 'raw': {c}}}"
    for c, state in [(c, _date_state_sql(c)) for c in P.DATE_COLUMNS]
    + [("transStamp", f"CASE WHEN ({_stamp_secs_sql('transStamp')}) IS NULL THEN 'invalid' END")]
)

STRICT_LOAD_SQL = f"""
WITH t AS (
  SELECT DISTINCT *, {' OR '.join(f'{c} IS NULL' for c in ops.TEXT_COLUMNS)} AS short FROM policy_txns),
b AS (
  SELECT *, CASE WHEN short THEN NULL {_BAD_VALUE_SQL} END AS bad FROM t
  WHERE short OR (portalId <> '' AND portalId NOT IN ({_ids_sql('history')} AND portalId IS NOT NULL)
                  AND portalId NOT IN ({_ids_sql('drop')} AND portalId IS NOT NULL)))
SELECT lineNo, portalId, bad.column AS column, bad.raw AS raw FROM b
WHERE (short OR bad IS NOT NULL) AND lineNo = (SELECT min(lineNo) FROM b WHERE short OR bad IS NOT NULL)
"""

COMPLETION_CALLS_SQL = f"""
WITH t AS (
  SELECT DISTINCT portalId, coalesce(strftime({_date_value_sql('transEffDate')}, '%Y-%m-%d'), '0001-01-01') AS effDate
  FROM policy_txns WHERE transStatus IN ('issued', 'bound') AND portalId <> ''),
c AS (
  SELECT t.*, s.riskId, s.termNumber, coalesce(s.quoteNumber, '') AS quoteNumber, k.seq, k.status
  FROM t JOIN ({LATEST_STATE_SQL}) s USING (portalId)
  JOIN (VALUES (0, 'Rated'), (1, 'Bound'), (2, 'Completed')) k(seq, status)
    ON k.seq > CASE s.transactionStatus WHEN 'Rated' THEN 0 WHEN 'Bound' THEN 1 WHEN 'Completed' THEN 2 ELSE -1 END
  WHERE s.riskId <> '' AND s.termNumber <> '')
SELECT portalId, effDate, seq, status, CAST(CASE WHEN status = 'Completed' THEN
    json_object('id', portalId, 'riskId', riskId, 'quoteNumber', quoteNumber, 'transactionStatus', status,
                'termNumber', termNumber, 'transactionEffectiveDate', effDate)
  ELSE json_object('id', portalId, 'riskId', riskId, 'quoteNumber', quoteNumber, 'transactionStatus', status,
                   'termNumber', termNumber) END AS VARCHAR) AS payload
FROM c
"""

VERIFY_MIGRATION_SQL = f"""
WITH s AS (SELECT * FROM ({LATEST_STATE_SQL}) WHERE portalId <> ''),
i AS (SELECT portalId, lower(transType) AS type FROM policy_txns WHERE transStatus IN ('issued', 'bound') AND portalId <> '')
SELECT portalId, 'unknown' AS problem FROM s WHERE NOT EXISTS (SELECT 1 FROM policy_txns t WHERE t.portalId = s.portalId)
UNION ALL
SELECT * FROM (
  SELECT i.portalId, CASE WHEN s.portalId IS NULL THEN 'missing'
      WHEN NOT EXISTS (SELECT 1 FROM i j WHERE j.portalId = i.portalId AND j.type = lower(s.transactionType)) THEN 'wrong type'
      WHEN s.transactionStatus IS DISTINCT FROM 'Completed' THEN 'not completed' END AS problem
  FROM (SELECT DISTINCT portalId FROM i) i LEFT JOIN s USING (portalId))
WHERE problem IS NOT NULL
"""

STRICT_TYPES_SQL = f"""
WITH t AS (
  SELECT *, {_base_sql('policyNum')} AS base FROM policy_txns
  WHERE portalId <> '' AND {' AND '.join(f'{c} IS NOT NULL' for c in ops.TEXT_COLUMNS)}
    AND portalId NOT IN (SELECT split_part(portalId, ',', 1) FROM policy_id_lists
                         WHERE listName IN ('history', 'drop', 'exclude') AND portalId IS NOT NULL))
SELECT transType, count(DISTINCT portalId) AS transactions, count(DISTINCT base) AS policies, min(lineNo) AS firstLine
FROM t WHERE base <> '' AND transType NOT IN ('new business', 'renewal', 'endorsement', 'cancellation') GROUP BY transType
"""

IN_FORCE_SQL = f"""
WITH t AS (
  SELECT {_base_sql('policyNum')} AS base, LOB, transType, {_date_value_sql('effDate')} AS start,
    {_date_value_sql('expDate')} AS stop, {_date_value_sql('cancelEffDate')} AS ended
  FROM policy_txns WHERE transStatus IN ('issued', 'bound')),
m AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2099-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, LOB, count(DISTINCT base) AS policies
FROM t JOIN m ON month >= start AND month < stop
WHERE base <> '' AND transType IN ('new business', 'renewal') AND NOT EXISTS (
  SELECT 1 FROM t c WHERE c.base = t.base AND c.transType = 'cancellation'
    AND c.ended >= t.start AND c.ended < t.stop AND c.ended <= month)
GROUP BY month, LOB
"""

HISTORIES_SQL = f"""
WITH RECURSIVE t AS (SELECT DISTINCT portalId AS id, prevPortalId AS prev, {_base_sql('policyNum')} AS base
                     FROM policy_txns WHERE portalId <> ''),
n AS (SELECT DISTINCT id, 'id ' || id AS hub FROM t
      UNION SELECT id, 'base ' || base FROM t WHERE base <> ''
      UNION SELECT id, 'id ' || prev FROM t WHERE prev IN (SELECT id FROM t)),
r AS (SELECT id, id AS other FROM n
      UNION SELECT r.id, b.id FROM r JOIN n a ON a.id = r.other JOIN n b ON b.hub = a.hub)
SELECT r.id AS portalId, min(other) AS history, count(DISTINCT other) AS ids,
  count(DISTINCT base) FILTER (WHERE base <> '') AS policies
FROM r JOIN t ON t.id = r.other GROUP BY r.id
"""
