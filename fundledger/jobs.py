"""Runnable jobs: each takes a session and the folder holding the ledger tables.

A job reads the tables with their declared schemas, builds its plan and
returns the result as a DataFrame.  Reports and summaries also take their
parameters by name (``year``, ``period``, ``fund``, ``project``).  Jobs whose result is a table others read
(reports, statements, loads, lookup tables) also write it, below the folder
named by ``spark.checkpoint.dir``, and return the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger import sinks
from fundledger.plans import accounts as A
from fundledger.plans import ingest as I
from fundledger.plans import postings as P
from fundledger.plans import projects as J
from fundledger.plans import reports as R
from fundledger.plans import summaries as S
from fundledger.plans import vendors as V
from fundledger.session import job_folder
from fundledger.sources.ledger import read_ledger


def written(spark: SparkSession, source: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the table of job ``name`` for this ``source`` and return the table as stored.

    A rerun over the same source replaces the table.
    """
    path = job_folder(spark, name, source)
    sinks.replace_table(df, path, partition_by)
    return sinks.read_table(spark, path, df.schema)


# ----------------------------------------------------------------- reports


def financial_planning_report(spark: SparkSession, source: str, **params) -> DataFrame:
    return written(spark, source, "financial_planning_report", R.financial_planning_report(read_ledger(spark, source), **params))


def quarterly_report(spark: SparkSession, source: str, **params) -> DataFrame:
    report = R.quarterly_report(read_ledger(spark, source), ordered=False, **params)
    return R.order_by_object(written(spark, source, "quarterly_report", report))


def project_detail_report(spark: SparkSession, source: str, **params) -> DataFrame:
    return R.project_detail_report(read_ledger(spark, source), **params)


def department_summary(spark: SparkSession, source: str, **params) -> DataFrame:
    return S.department_summary(read_ledger(spark, source), **params)


def category_summary(spark: SparkSession, source: str, **params) -> DataFrame:
    return S.category_summary(read_ledger(spark, source), **params)


def fund_category_statement(spark: SparkSession, source: str, **params) -> DataFrame:
    statement = S.fund_category_statement(read_ledger(spark, source), **params)
    return written(spark, source, "fund_category_statement", statement, ["a_fund_seg1"])


def department_summary_all_funds(spark: SparkSession, source: str) -> DataFrame:
    return S.department_summary_all_funds(read_ledger(spark, source))


def project_detail_all_projects(spark: SparkSession, source: str) -> DataFrame:
    rows = J.project_detail_all_projects(read_ledger(spark, source))
    return written(spark, source, "project_detail_all_projects", rows, ["a_project"]).orderBy("a_project", "jl_effective_dt")


def quarterly_snapshots(spark: SparkSession, source: str, **params) -> DataFrame:
    """All snapshots kept so far; a run replaces those of its own ``periods`` only."""
    snapshots, path = S.quarterly_snapshots(read_ledger(spark, source), **params), job_folder(spark, "quarterly_snapshots", source)
    sinks.replace_partitions(snapshots, path, ["report_period"])
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)


def multi_year_planning_runs(spark: SparkSession, source: str) -> DataFrame:
    return S.multi_year_planning_runs(read_ledger(spark, source))


def fund_charcode_rollup(spark: SparkSession, source: str) -> DataFrame:
    return S.fund_charcode_rollup(read_ledger(spark, source))


def close_cutoff_restatement(spark: SparkSession, source: str) -> DataFrame:
    return S.close_cutoff_restatement(read_ledger(spark, source))


def yoy_category_change(spark: SparkSession, source: str) -> DataFrame:
    return S.yoy_category_change(read_ledger(spark, source))


# ---------------------------------------------------------------- accounts


def classify_accounts_monthly(spark: SparkSession, source: str) -> DataFrame:
    return written(spark, source, "classify_accounts_monthly", A.classify_accounts_monthly(read_ledger(spark, source)))


def classify_accounts_quarterly(spark: SparkSession, source: str) -> DataFrame:
    return written(spark, source, "classify_accounts_quarterly", A.classify_accounts_quarterly(read_ledger(spark, source)))


def unclassified_accounts(spark: SparkSession, source: str) -> DataFrame:
    return A.unclassified_accounts(read_ledger(spark, source))


def account_budget_for_year(spark: SparkSession, source: str) -> DataFrame:
    return A.account_budget_for_year(read_ledger(spark, source))


def planning_budgets_by_account(spark: SparkSession, source: str) -> DataFrame:
    return A.planning_budgets_by_account(read_ledger(spark, source))


def capital_adjusted_actuals_by_account(spark: SparkSession, source: str) -> DataFrame:
    df = A.capital_adjusted_actuals_by_account(read_ledger(spark, source))
    return df.select("a_org", "a_object", "a_project", "a_fund_seg1", "cy_net_amount", "ly_net_amount", "ly_net_amount_ye")


def budget_variance_by_category(spark: SparkSession, source: str) -> DataFrame:
    return A.budget_variance_by_category(read_ledger(spark, source))


def top_overspent_orgs(spark: SparkSession, source: str) -> DataFrame:
    return A.top_overspent_orgs(read_ledger(spark, source))


def category_period_trend(spark: SparkSession, source: str) -> DataFrame:
    return A.category_period_trend(read_ledger(spark, source))


def accounts_without_postings(spark: SparkSession, source: str) -> DataFrame:
    return A.accounts_without_postings(read_ledger(spark, source))


def shared_org_object_accounts(spark: SparkSession, source: str) -> DataFrame:
    return A.shared_org_object_accounts(read_ledger(spark, source))


def concat_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    return A.concat_key_collisions(read_ledger(spark, source))


def orphan_postings(spark: SparkSession, source: str) -> DataFrame:
    return A.orphan_postings(read_ledger(spark, source))


def account_postings_enriched(spark: SparkSession, source: str) -> DataFrame:
    # A task sorts its rows by year to write them: it gets a part of bounded size, however large the files read are.
    df = A.account_postings_enriched(read_ledger(spark, source)).hint("rebalance", "j_transact_year", "j_transact_period")
    return written(spark, source, "account_postings_enriched", df, ["j_transact_year"])


def fund_net_position_by_year(spark: SparkSession, source: str) -> DataFrame:
    return A.fund_net_position_by_year(read_ledger(spark, source))


def trial_balance_by_fund_period(spark: SparkSession, source: str) -> DataFrame:
    return A.trial_balance_by_fund_period(read_ledger(spark, source))


def source_mix_by_fund(spark: SparkSession, source: str) -> DataFrame:
    return A.source_mix_by_fund(read_ledger(spark, source))


def capital_gen_reversals(spark: SparkSession, source: str) -> DataFrame:
    return A.capital_gen_reversals(read_ledger(spark, source))


# ---------------------------------------------------------------- postings


def account_ytd_actuals(spark: SparkSession, source: str) -> DataFrame:
    return P.account_ytd_actuals(read_ledger(spark, source))


def account_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    return P.account_activity_profile(read_ledger(spark, source))


def cumulative_actuals_by_period(spark: SparkSession, source: str) -> DataFrame:
    return P.cumulative_actuals_by_period(read_ledger(spark, source))


def period13_adjustments(spark: SparkSession, source: str) -> DataFrame:
    return P.period13_adjustments(read_ledger(spark, source))


def commitment_balances_by_account(spark: SparkSession, source: str) -> DataFrame:
    return P.commitment_balances_by_account(read_ledger(spark, source))


def late_postings_by_period(spark: SparkSession, source: str) -> DataFrame:
    return P.late_postings_by_period(read_ledger(spark, source))


def duplicate_postings(spark: SparkSession, source: str) -> DataFrame:
    return P.duplicate_postings(read_ledger(spark, source))


def unbalanced_journal_entries(spark: SparkSession, source: str) -> DataFrame:
    return P.unbalanced_journal_entries(read_ledger(spark, source))


def approx_distinct_accounts_by_period(spark: SparkSession, source: str) -> DataFrame:
    return P.approx_distinct_accounts_by_period(read_ledger(spark, source))


def posting_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return P.posting_amount_quantiles(read_ledger(spark, source))


def heavy_hitter_accounts(spark: SparkSession, source: str) -> DataFrame:
    return P.heavy_hitter_accounts(read_ledger(spark, source))


def audit_sample_postings(spark: SparkSession, source: str) -> DataFrame:
    return P.audit_sample_postings(read_ledger(spark, source))


# ---------------------------------------------------------------- projects


def project_totals(spark: SparkSession, source: str) -> DataFrame:
    return J.project_totals(read_ledger(spark, source))


def project_budget_overruns(spark: SparkSession, source: str) -> DataFrame:
    return J.project_budget_overruns(read_ledger(spark, source))


def project_lookup_misses(spark: SparkSession, source: str) -> DataFrame:
    return J.project_lookup_misses(read_ledger(spark, source))


def lookup_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return J.lookup_key_conflicts(read_ledger(spark, source))


def carried_forward_balances(spark: SparkSession, source: str) -> DataFrame:
    return J.carried_forward_balances(read_ledger(spark, source))


def project_commitments(spark: SparkSession, source: str) -> DataFrame:
    return J.project_commitments(read_ledger(spark, source))


def vendor_spend_by_project(spark: SparkSession, source: str) -> DataFrame:
    return J.vendor_spend_by_project(read_ledger(spark, source))


def top_vendors_by_spend(spark: SparkSession, source: str) -> DataFrame:
    return J.top_vendors_by_spend(read_ledger(spark, source))


def project_monthly_spend(spark: SparkSession, source: str) -> DataFrame:
    return J.project_monthly_spend(read_ledger(spark, source))


def project_cumulative_spend(spark: SparkSession, source: str) -> DataFrame:
    return J.project_cumulative_spend(read_ledger(spark, source))


def reconcile_project_to_gl(spark: SparkSession, source: str) -> DataFrame:
    return J.reconcile_project_to_gl(read_ledger(spark, source))


def approx_distinct_vendors_by_project_year(spark: SparkSession, source: str) -> DataFrame:
    return J.approx_distinct_vendors_by_project_year(read_ledger(spark, source))


def duplicate_project_transactions(spark: SparkSession, source: str) -> DataFrame:
    return J.duplicate_project_transactions(read_ledger(spark, source))


def vendor_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    return V.vendor_identity_clusters(read_ledger(spark, source))


# ------------------------------------------------------------------- loads


def _load_root(spark: SparkSession, source: str, name: str) -> I.LoadPaths:
    return I.LoadPaths(job_folder(spark, name, source))


def ingest_accounts(spark: SparkSession, source: str) -> DataFrame:
    ledger = read_ledger(spark, source)
    out = _load_root(spark, source, "ingest_accounts")
    I.load_accounts(ledger, out)
    return sinks.read_table(spark, out.table("accounts"), ledger.gl_master.schema)


def ingest_postings(spark: SparkSession, source: str) -> DataFrame:
    ledger = read_ledger(spark, source)
    out = _load_root(spark, source, "ingest_postings")
    I.load_postings(ledger, out)
    schema = ledger.gl_detail.schema
    return sinks.read_table(spark, out.table("postings"), schema)


def quarantine_postings(spark: SparkSession, source: str) -> DataFrame:
    ledger = read_ledger(spark, source)
    out = _load_root(spark, source, "quarantine_postings")
    I.load_postings(ledger, out)
    schema = I.quarantine_postings(ledger).schema
    return sinks.read_table(spark, out.table("postings_quarantine"), schema)


def ingest_project_ledger(spark: SparkSession, source: str) -> DataFrame:
    ledger = read_ledger(spark, source)
    out = _load_root(spark, source, "ingest_project_ledger")
    I.load_project_ledger(ledger, out)
    return sinks.read_table(spark, out.table("transactions"), ledger.pa_transact_detail.schema)


def ledger_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Log the quality counts and return them; repeated account keys stop the load."""
    return I.quality_gate(spark, read_ledger(spark, source), job_folder(spark, "ledger_quality_log", source))


# ------------------------------------------------------- upserts and streams


def merge_posting_versions(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans.versions import merge_posting_versions as merge

    return merge(spark, read_ledger(spark, source).gl_detail, job_folder(spark, "merge_posting_versions", source))


def _stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    from fundledger.sources.ledger import stream_table

    return stream_table(spark, source, table)


def _folders(spark: SparkSession, source: str, name: str):
    from fundledger.streaming.feeds import StreamFolders

    return StreamFolders(job_folder(spark, name, source))


def stream_account_period_totals(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    return feeds.account_period_totals(_stream(spark, source, "gl_detail"), _folders(spark, source, "stream_account_period_totals"))


def stream_posting_upserts(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    return feeds.posting_upserts(_stream(spark, source, "gl_detail"), _folders(spark, source, "stream_posting_upserts"))


def stream_dedupe_postings(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    return feeds.dedupe_postings(_stream(spark, source, "gl_detail"), _folders(spark, source, "stream_dedupe_postings"))


def stream_late_posting_split(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    return feeds.late_posting_split(_stream(spark, source, "gl_detail"), _folders(spark, source, "stream_late_posting_split"))


def stream_fund_ytd_actuals(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    accounts = read_ledger(spark, source).accounts
    return feeds.fund_ytd_actuals(_stream(spark, source, "gl_detail"), accounts, _folders(spark, source, "stream_fund_ytd_actuals"))


def stream_project_running_totals(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    return feeds.project_running_totals(
        _stream(spark, source, "pa_transact_detail"), _folders(spark, source, "stream_project_running_totals")
    )


def stream_vendor_monthly_spend(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    return feeds.vendor_monthly_spend(
        _stream(spark, source, "pa_transact_detail"), _folders(spark, source, "stream_vendor_monthly_spend")
    )


def stream_budget_overrun_alerts(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.streaming import feeds

    accounts = read_ledger(spark, source).accounts
    return feeds.budget_overrun_alerts(
        _stream(spark, source, "gl_detail"), accounts, _folders(spark, source, "stream_budget_overrun_alerts")
    )


def incremental_category_refresh(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans.incremental import incremental_category_refresh as refresh

    return refresh(spark, read_ledger(spark, source), job_folder(spark, "incremental_category_refresh", source))


# -------------------------------------------------------------- oversight


def budget_entries_vs_master(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans import oversight

    return oversight.budget_entries_vs_master(read_ledger(spark, source))


def posting_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans import oversight

    return oversight.posting_anomaly_scores(read_ledger(spark, source))


def year_end_forecast_by_category(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans import oversight

    return oversight.year_end_forecast_by_category(read_ledger(spark, source))


# ------------------------------------------------------- closing and control


def quarter_end_publication(spark: SparkSession, source: str, **params) -> DataFrame:
    from fundledger.plans import closing

    return closing.quarter_end_publication(read_ledger(spark, source), job_folder(spark, "quarter_end_publication", source), **params)


def year_end_close(spark: SparkSession, source: str, **params) -> DataFrame:
    from fundledger.plans import closing

    return closing.year_end_close(read_ledger(spark, source), job_folder(spark, "year_end_close", source), **params)


def ledger_to_report_bridge(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans import control

    return control.ledger_to_report_bridge(read_ledger(spark, source))


def duplicate_payment_candidates(spark: SparkSession, source: str, **params) -> DataFrame:
    from fundledger.plans import control

    return control.duplicate_payment_candidates(read_ledger(spark, source), **params)


def available_budget(spark: SparkSession, source: str, **params) -> DataFrame:
    from fundledger.plans import control

    return control.available_budget(read_ledger(spark, source), **params)


def cash_flow_statement(spark: SparkSession, source: str, **params) -> DataFrame:
    from fundledger.plans import control

    return control.cash_flow_statement(read_ledger(spark, source), **params)


def report_reconciliation(spark: SparkSession, source: str, **params) -> DataFrame:
    from fundledger.plans import control

    return control.report_reconciliation(read_ledger(spark, source), **params)


def posting_history(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans import history

    return history.posting_history(read_ledger(spark, source), job_folder(spark, "posting_history", source))


def category_rule_audit(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans import category_rules

    return category_rules.category_rule_audit(read_ledger(spark, source))


def object_rule_map(spark: SparkSession, source: str) -> DataFrame:
    from fundledger.plans import category_rules

    return category_rules.object_rule_map(read_ledger(spark, source))


def sql_report_calls(spark: SparkSession, source: str) -> DataFrame:
    """Register the ledger and its reports for SQL users, and total three calls."""
    from fundledger.plans import sql_reports
    from fundledger.sources.catalog import catalog_ledger, register_tables

    database = "ledger_" + job_folder(spark, "catalog", source).rsplit("/", 1)[-1]
    register_tables(spark, source, database)
    sql_reports.register_reports(spark, catalog_ledger(spark, database))
    return sql_reports.report_totals(spark)
