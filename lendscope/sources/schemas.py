"""Names, keys and standard schemas of the lender's tables.

Jobs select columns by type where possible, so a table may have more columns than are listed here.
"""

from typing import NamedTuple

CLIENT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ROW_ORDER = "row_order"
LABEL = "target"

# Identifier columns, excluded from statistics. sk_dpd is a measure despite its name.
ID_COLUMNS = (CLIENT_ID, CREDIT_ID, LOAN_ID, ROW_ORDER)
# The ID only identifies the row. Using it as a predictor would leak the application order to the model.
NON_PREDICTOR_COLUMNS = (CLIENT_ID, LABEL)

BUREAU_TABLES = ("bureau", "bureau_balance")
LOAN_TABLES = (
    "previous_application",
    "installments_payments",
    "credit_card_balance",
    "pos_cash_balance",
)
HISTORY_TABLES = (*BUREAU_TABLES, *LOAN_TABLES)
SOURCE_TABLES = ("application_train", *HISTORY_TABLES)


class ForeignKey(NamedTuple):
    """A foreign key from child tables to a parent table. Referential integrity is not enforced in the data."""

    parent: str
    key: str
    children: tuple[str, ...]


FOREIGN_KEYS = (
    ForeignKey("application_train", CLIENT_ID, ("bureau", "previous_application")),
    ForeignKey("bureau", CREDIT_ID, ("bureau_balance",)),
    ForeignKey(
        "previous_application",
        LOAN_ID,
        ("installments_payments", "credit_card_balance", "pos_cash_balance"),
    ),
)

_APPLICATION_DDL = """
    name_contract_type string, code_gender string, flag_own_car string, flag_own_realty string,
    name_type_suite string, name_income_type string, name_education_type string, name_family_status string,
    name_housing_type string, occupation_type string, organization_type string, wallsmaterial_mode string,
    cnt_children bigint, cnt_fam_members double, amt_income_total double, amt_credit double,
    amt_annuity double, amt_goods_price double, days_birth bigint, days_employed bigint,
    days_registration double, days_id_publish bigint, days_last_phone_change double, own_car_age double,
    region_population_relative double, region_rating_client bigint, ext_source_1 double, ext_source_2 double,
    ext_source_3 double, livingarea_avg double, basementarea_avg double, commonarea_avg double,
    obs_30_cnt_social_circle double, def_30_cnt_social_circle double, obs_60_cnt_social_circle double,
    def_60_cnt_social_circle double, flag_mobil bigint, flag_email bigint, flag_document_3 bigint,
    amt_req_credit_bureau_mon double, amt_req_credit_bureau_qrt double, amt_req_credit_bureau_year double"""


def _parse_ddl(ddl: str) -> dict[str, str]:
    return dict(column_def.split() for column_def in ddl.split(","))


# Each schema maps column names to types, in column order.
TABLE_SCHEMAS = {
    "application_train": _parse_ddl(
        f"sk_id_curr bigint, target bigint, {_APPLICATION_DDL}"
    ),
    "application_test": _parse_ddl(f"sk_id_curr bigint, {_APPLICATION_DDL}"),
    "bureau": _parse_ddl("""
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
        credit_type string, days_credit bigint, credit_day_overdue bigint, days_credit_enddate double,
        days_enddate_fact double, days_credit_update bigint, cnt_credit_prolong bigint, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_limit double, amt_credit_sum_overdue double,
        amt_credit_max_overdue double, amt_annuity double"""),
    "bureau_balance": _parse_ddl(
        "sk_id_bureau bigint, months_balance bigint, status string"
    ),
    "previous_application": _parse_ddl(
        """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
        code_reject_reason string, name_client_type string, name_goods_category string, channel_type string,
        name_yield_group string, amt_application double, amt_credit double, amt_annuity double,
        amt_down_payment double, amt_goods_price double, rate_interest_primary double,
        rate_interest_privileged double, hour_appr_process_start bigint, days_decision bigint,
        cnt_payment double, days_first_due double, days_last_due double, nflag_insured_on_approval double"""
    ),
    "installments_payments": _parse_ddl(
        """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version bigint, num_instalment_number bigint,
        days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double"""
    ),
    "credit_card_balance": _parse_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double,
        amt_credit_limit_actual bigint, amt_drawings_atm_current double, amt_drawings_current double,
        amt_payment_current double, cnt_drawings_current bigint, name_contract_status string, sk_dpd bigint,
        sk_dpd_def bigint"""),
    "pos_cash_balance": _parse_ddl(
        """
        row_order bigint, sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd bigint, sk_dpd_def bigint"""
    ),
}

# Schema of an incoming application CSV file, in field order.
APPLICATION_CSV_SCHEMA = _parse_ddl(
    """
    sk_id_curr bigint, name_contract_type string, name_type_suite string, organization_type string,
    cnt_children bigint, amt_income_total double, amt_credit double, amt_annuity double,
    amt_goods_price double, days_birth bigint, days_employed bigint, ext_source_1 double"""
)
