"""Declared schemas of the three dated campaign tables (column names and types as published)."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "INT": IntegerType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}


def _type(name: str) -> DataType:
    decimal = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    return DecimalType(int(decimal.group(1)), int(decimal.group(2))) if decimal else _TYPES[name]


def _schema(columns: str) -> StructType:
    """A schema from ``name TYPE`` pairs separated by commas (names may be back-quoted)."""
    pairs = re.findall(r"(`[^`]+`|\w+)\s+(DECIMAL\(\d+,\d+\)|\w+)", columns)
    return StructType([StructField(n.strip("`"), _type(t)) for n, t in pairs])


# Firm attributes from the CRM, one slice per as_of_date.
FIRM_ATTRIBUTES = _schema(
    """
    firm_crd STRING, institution_name STRING, institution_record_type STRING, institution_id_18digit STRING,
    funds_available STRING, `total_assets_$mil` DOUBLE, `total_fund_commitments_($mn)` DECIMAL(19,2),
    last_activity DATE, last_appointment_date DATE, lead STRING, support STRING, `aum_$mil` DOUBLE,
    lead_management STRING, relationship_status STRING, likelihood_of_reinvestment STRING,
    business_city STRING, business_state_province STRING, business_country STRING, phone STRING,
    vendor_firm_id STRING, parent_institution STRING, sub_region STRING, territory STRING,
    as_of_date DATE, loaded_at TIMESTAMP
    """
)

# One product segment of the advisor vehicle metrics with its inverted quintile.
CAMPAIGN_VEHICLE = _schema(
    """
    as_of_date DATE, contact_id DECIMAL(20,0), crd_number INT, asset_class STRING, vehicle_wrapper STRING,
    sales_rank_90day DOUBLE, sales_score_90day DOUBLE, sales_rank_180day DOUBLE, sales_score_180day DOUBLE,
    sales_rank_12mo DOUBLE, sales_score_12mo DOUBLE, sales_12mo DOUBLE, sales_frequency DOUBLE,
    last_purchase DATE, max_purchase DOUBLE, new_manager STRING, rank_aum DOUBLE, aum_score DOUBLE, aum DOUBLE,
    reds_rank_90day DOUBLE, reds_score_90day DOUBLE, reds_rank_180day DOUBLE, reds_score_180day DOUBLE,
    reds_rank_12mo DOUBLE, reds_score_12mo DOUBLE, reds_12mo DOUBLE, reds_frequency DOUBLE,
    last_red DATE, max_red DOUBLE, sales_growth_yr DOUBLE, sales_momentum_score DOUBLE,
    `1031/oz_quintile` INT, loaded_at TIMESTAMP
    """
)

# Overall advisor metrics enriched with firm, contact and vehicle data, with two quintiles.
CAMPAIGN_OVERALL = _schema(
    """
    crd_number INT, contact_id DECIMAL(20,0), firm_crd INT, as_of_date DATE, firm_id DECIMAL(20,0),
    office_id DECIMAL(20,0), sf_18_digit_id_formula STRING, sf_18_digit_id STRING, firm_name STRING,
    funds_available STRING, firm_total_commitments_mn DECIMAL(19,2), Firm_Last_Activity DATE,
    Firm_Last_Appointment DATE, Institution_Type STRING, channel_name STRING, territory_name STRING,
    rep_type STRING, contact_name STRING, email_address STRING, office_phone STRING, address_line_1 STRING,
    address_line_2 STRING, city STRING, state STRING, zip STRING, relationship STRING,
    sales_rank_90day INT, sales_score_90day DOUBLE, sales_rank_180day INT, sales_score_180day DOUBLE,
    sales_rank_12mo INT, sales_score_12mo DOUBLE, sales_12mo DOUBLE, sales_frequency DOUBLE,
    last_purchase DATE, max_purchase DOUBLE, new_manager STRING, qualified_investor DOUBLE, rank_aum DOUBLE,
    alt_user STRING, aum_score DOUBLE, overall_alt_quintile INT, aum DOUBLE,
    reds_rank_90day INT, reds_score_90day DOUBLE, reds_rank_180day INT, reds_score_180day DOUBLE,
    reds_rank_12mo INT, reds_score_12mo DOUBLE, reds_12mo DOUBLE, reds_frequency DOUBLE,
    last_red DATE, max_red DOUBLE, sales_growth_yr DOUBLE, sales_momentum_score DOUBLE,
    asset_class STRING, vehicle_wrapper STRING, `1031/oz_sales_rank_12mo` DOUBLE, `1031/oz_quintile` INT,
    loaded_at TIMESTAMP
    """
)
