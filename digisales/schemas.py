"""Declared schemas of the eleven inputs and column orders of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

from digisales.rules import MARGIN_COLUMNS

_S = T.StringType()
_MONEY = T.DecimalType(18, 2)
_RATE = T.DecimalType(9, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_MARGINS = tuple((m, _RATE) for m in MARGIN_COLUMNS)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "policies": _struct(
        ("pol_num", _S), ("plan_code_base", _S), ("vers_num_base", _S),
        ("dist_chnl_cd", _S), ("pmt_mode", _S), ("pol_stat_cd", _S),
        ("mode_prem", _MONEY), ("pol_iss_dt", T.TimestampNTZType()),
        ("pol_eff_dt", T.DateType()), ("agt_code", _S), ("wa_cd_1", _S),
    ),
    "policy_links": _struct(
        ("pol_num", _S), ("cli_num", _S), ("link_typ", _S), ("rec_status", _S),
    ),
    "submissions": _struct(
        ("pol_num", _S), ("source", _S), ("api_import_time", T.TimestampNTZType()),
        ("batch_trxn_dt", T.DateType()), ("batch_trxn_amt", _MONEY),
        ("shopee_order_id", _S), ("case_status", _S), ("case_count", T.IntegerType()),
        ("agent_location_code", _S), ("agent_code_level_6", _S),
        ("reporting_date", T.DateType()),
    ),
    "margin_history": _struct(
        ("plan_code", _S), ("effective_qtr", _S), ("effective_date", T.DateType()),
        *_MARGINS,
    ),
    "plan_map": _struct(("plan_code", _S), ("nbv_factor_group", _S), *_MARGINS),
    "location_map": _struct(("loc_cd", _S), ("rh_code", _S), ("rh_name", _S)),
    "agents": _struct(("agt_code", _S), ("loc_code", _S)),
    "agent_scorecard": _struct(
        ("agt_code", _S), ("monthend_dt", T.DateType()), ("agent_tier", _S),
    ),
    "customers": _struct(
        ("cli_num", _S), ("id_num", _S), ("sex_code", _S), ("cur_age", T.IntegerType()),
        ("frst_iss_age", T.IntegerType()), ("city", _S),
    ),
    "agent_master": _struct(("id_num", _S), ("agt_code", _S)),
    "policy_mart": _struct(
        ("po_num", _S), ("pol_num", _S), ("frst_iss_dt", T.DateType()),
        ("pol_stat_cd", _S), ("tot_ape", _MONEY),
    ),
}

INPUT_TABLES = tuple(INPUT_SCHEMAS)

# Past states of customers and of the policy datamart, read only by jobs that look back.
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "customers_history": _struct(
        ("load_id", T.LongType()), ("monthend_dt", T.DateType()), ("cli_num", _S),
        ("cur_age", T.IntegerType()), ("frst_iss_age", T.IntegerType()), ("city", _S),
    ),
    "policy_mart_history": _struct(
        ("load_id", T.LongType()), ("monthend_dt", T.DateType()), ("po_num", _S), ("pol_num", _S),
        ("frst_iss_dt", T.DateType()), ("pol_stat_cd", _S), ("tot_ape", _MONEY),
    ),
}

TABLE_SCHEMAS = INPUT_SCHEMAS | HISTORY_SCHEMAS

# Staging table of valued digital sales written by the mart refresh.
MART_SALES_COLUMNS = (
    "source", "api_import_time", "cli_num", "pol_num", "agt_code", "agent_tier",
    "agent_location_code", "batch_trxn_dt", "batch_trxn_amt", "shopee_order_id",
    "plan_code_base", "vers_num_base", "dist_chnl_cd", "pol_iss_dt", "pol_eff_dt",
    "pol_stat_cd", "case_status", "agent_code_level_6", "agent_name_level_6",
    "case_count", "reporting_date", "nbv",
)

CUSTOMER_AGENT_FLAG_COLUMNS = ("cli_num", "agt_ind")
OWNER_FIRST_ISSUE_COLUMNS = ("po_num", "frst_iss_dt")
OWNER_HOLDINGS_COLUMNS = ("po_num", "no_pols", "tot_ape")

MART_UPSELL_COLUMNS = (
    "cli_num", "pol_num", "plan_code_base", "nbv_factor_group", "pol_iss_dt",
    "agt_code", "ape_upsell", "nbv_upsell",
)

# The 36-column dashboard table.
MART_COLUMNS = (
    "source", "api_import_time", "cli_num", "gender", "age_curr", "VIP_cat", "city",
    "tenure", "tot_ape", "agent_ind", "pol_num", "agent_code", "agent_tier",
    "agent_location_code", "batch_trxn_dt", "batch_trxn_amt", "NBV",
    "shopee_order_id", "plan_code", "vers_num", "pol_iss_dt", "policy_effective_date",
    "policy_status_code", "case_status", "agent_code_level_6", "agent_name_level_6",
    "case_count", "reporting_date", "no_pols", "CC_Upsell", "CC_Plancode",
    "CC_ProductGroup", "iss_dt_Upsell", "APE_Upsell", "new_ind", "NBV_Upsell",
)

REPORT_SALES_COLUMNS = (
    "source", "api_import_time", "cli_num", "pol_num", "agt_code", "agent_tier",
    "agent_location_code", "batch_trxn_dt", "batch_trxn_amt", "shopee_order_id",
    "plan_code_base", "vers_num_base", "dist_chnl_cd", "pol_iss_dt", "pol_eff_dt",
    "pol_stat_cd", "case_status", "agent_code_level_6", "case_count", "nbv",
    "reporting_date",
)

REPORT_UPSELL_COLUMNS = (
    "cli_num", "pol_num", "pol_iss_dt", "agt_code", "ape_upsell", "nbv_upsell",
)

# The 25-column submission report.
REPORT_COLUMNS = (
    "source", "api_import_time", "cli_num", "pol_num", "agent_code", "agent_tier",
    "agent_location_code", "batch_trxn_dt", "batch_trxn_amt", "shopee_order_id",
    "plan_code", "vers_num", "pol_iss_dt", "policy_effective_date",
    "policy_status_code", "case_status", "agent_code_level_6", "case_count",
    "reporting_date", "CC_Upsell", "iss_dt_Upsell", "APE_Upsell", "new_ind", "NBV",
    "NBV_Upsell",
)
