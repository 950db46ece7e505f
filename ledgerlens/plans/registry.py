"""Every job of the library by name, each a function of ``(spark, raw_dir)``."""

from __future__ import annotations

from ledgerlens.plans import adhoc, build, outlook, profile, quarantine, star
from ledgerlens.streaming import jobs as streams

QUERIES = {
    "silver_district": star.silver_district,
    "silver_account": star.silver_account,
    "silver_disp": star.silver_disp,
    "silver_client": star.silver_client,
    "silver_trans": star.silver_trans,
    "dim_client": star.dim_client,
    "fact_transaction": star.fact_transaction,
    "fact_account_monthly": star.fact_account_monthly,
    "account_risk_features": star.account_risk_features,
    "dim_account": star.dim_account,
    "risk_segment_summary": star.risk_segment_summary,
    "risk_by_tier": star.risk_by_tier,
    "risk_reason_split": star.risk_reason_split,
    "deposit_concentration": star.deposit_concentration,
    "yearly_flows": star.yearly_flows,
    "portfolio_balance": star.portfolio_balance,
    "monthly_seasonality": star.monthly_seasonality,
    "penalty_vs_tenure": star.penalty_vs_tenure,
    "retention_scenarios": star.retention_scenarios,
    "at_risk_watchlist": star.at_risk_watchlist,
    "district_correlation": star.district_correlation,
    "balance_reconciliation": star.balance_reconciliation,
    "opening_balance_gaps": star.opening_balance_gaps,
    "accounts_opened_by_year": star.accounts_opened_by_year,
    "activity_rate": star.activity_rate,
    "product_penetration": star.product_penetration,
    "counterparty_coverage": star.counterparty_coverage,
    "cross_sell_targets": star.cross_sell_targets,
    "outflow_by_counterparty_bank": star.outflow_by_counterparty_bank,
    "opening_cohort_retention": star.opening_cohort_retention,
    "risk_segment_trend": star.risk_segment_trend,
    "star_slice": star.star_slice,
    "account_risk_history": outlook.account_risk_history,
    "churn_signal_backtest": outlook.churn_signal_backtest,
    "liquidity_forecast": outlook.liquidity_forecast,
    "loan_default_model": outlook.loan_default_model,
    "ledger_quarantine": quarantine.ledger_quarantine,
    "column_catalog": profile.column_catalog,
    "table_profile": profile.table_profile,
    "approx_table_profile": profile.approx_table_profile,
    "ledger_span": profile.ledger_span,
    "loan_status_mix": profile.loan_status_mix,
    "value_counts": profile.value_counts,
    "key_multiplicity": profile.key_multiplicity,
    "duplicate_key_counts": profile.duplicate_key_counts,
    "non_numeric_counts": profile.non_numeric_counts,
    "non_numeric_rows": profile.non_numeric_rows,
    "date_column_scan": profile.date_column_scan,
    "yymmdd_part_ranges": profile.yymmdd_part_ranges,
    "decoded_date_span": profile.decoded_date_span,
    "blank_kinds": profile.blank_kinds,
    "low_cardinality_scan": profile.low_cardinality_scan,
    "type_operation_crosstab": profile.type_operation_crosstab,
    "share_of_total": profile.share_of_total,
    "numeric_describe": profile.numeric_describe,
    "grouped_describe": profile.grouped_describe,
    "structural_null_profile": profile.structural_null_profile,
    "null_subset_describe": profile.null_subset_describe,
    "overdraft_summary": profile.overdraft_summary,
    "overdraft_by_purpose": profile.overdraft_by_purpose,
    "birth_month_histogram": profile.birth_month_histogram,
    "birth_month_clusters": profile.birth_month_clusters,
    "infer_direction": profile.infer_direction,
    "balance_chain_breaks": profile.balance_chain_breaks,
    "late_arrival_report": profile.late_arrival_report,
    "closing_balance": profile.closing_balance,
    "join_fanout_audit": profile.join_fanout_audit,
    "join_measure_inflation": profile.join_measure_inflation,
    "bad_dimension_impact": profile.bad_dimension_impact,
    "ledger_preview": profile.ledger_preview,
    "duplicate_key_example": profile.duplicate_key_example,
    "build_silver": build.build_silver,
    "build_gold": build.build_gold,
    "ledger_refresh": build.ledger_refresh,
    "raw_load_check": build.raw_load_check,
    "sql_over_raw": adhoc.sql_over_raw,
    "trans_stream_ingest": streams.trans_stream_ingest,
    "overdraft_alert_stream": streams.overdraft_alert_stream,
    "monthly_activity_stream": streams.monthly_activity_stream,
    "closing_balance_stream": streams.closing_balance_stream,
    "approx_amount_quantiles": profile.approx_amount_quantiles,
    "shared_account_groups": profile.shared_account_groups,
    "star_integrity_checks": star.star_integrity_checks,
    "client_overview": star.client_overview,
    "deposit_funding_cost": star.deposit_funding_cost,
    "dim_district": star.dim_district,
    "standing_order_coverage": star.standing_order_coverage,
    "age_band_flows": star.age_band_flows,
    "standing_order_lapse": star.standing_order_lapse,
    "counterparty_bank_shift": star.counterparty_bank_shift,
    "account_bank_shift": star.account_bank_shift,
}
