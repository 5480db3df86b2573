"""Table specifications of the telecom churn lake.

A spec holds one ordered entry per column: the delivered header name, the
bronze (snake_case) name and the cleaning rule.  The read schema, the cleaning
lists and the rename map all derive from it, so they can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "text"
FLAG = "flag"
DECIMAL = "decimal"
INTEGER = "integer"

# Bronze type produced by each cleaning rule.
RULE_TYPES = {TEXT: "string", FLAG: "boolean", DECIMAL: "double", INTEGER: "int"}

# Partition column every bronze table ends with.
INGEST_DATE = "ingest_date"

# Column that carries the raw line of a malformed services record.
CORRUPT = "_corrupt"


@dataclass(frozen=True)
class Column:
    raw: str
    bronze: str
    rule: str

    @property
    def bronze_type(self) -> str:
        return RULE_TYPES[self.rule]


@dataclass(frozen=True)
class TableSpec:
    name: str
    landing: str
    columns: tuple[Column, ...]

    @property
    def raw_names(self) -> list[str]:
        return [c.raw for c in self.columns]

    @property
    def bronze_names(self) -> list[str]:
        return [c.bronze for c in self.columns]

    def names_with_rule(self, rule: str) -> list[str]:
        return [c.bronze for c in self.columns if c.rule == rule]

    @property
    def rename_map(self) -> dict[str, str]:
        return {c.raw: c.bronze for c in self.columns}

    def bronze_ddl(self, with_ingest_date: bool = True, with_corrupt: bool = False) -> str:
        parts = [f"`{c.bronze}` {c.bronze_type}" for c in self.columns]
        if with_ingest_date:
            parts.append(f"`{INGEST_DATE}` string")
        if with_corrupt:
            parts.append(f"`{CORRUPT}` string")
        return ", ".join(parts)

    def text_ddl(self) -> str:
        return ", ".join(f"`{c.bronze}` string" for c in self.columns)


def _spec(name: str, landing: str, rows: list[tuple[str, str, str]]) -> TableSpec:
    return TableSpec(name, landing, tuple(Column(*r) for r in rows))


# Services: the 29 delivered header names in file order, with bronze names and rules.
SERVICES = _spec("services", "services_raw_lines", [
    ("CustomerID", "customer_id", TEXT),
    ("Count", "count", INTEGER),
    ("Quarter", "quarter", TEXT),
    ("Referred a Friend", "referred_a_friend", FLAG),
    ("Number of Referrals", "number_of_referrals", INTEGER),
    ("Tenure in Months", "tenure_in_months", INTEGER),
    ("Offer", "offer", TEXT),
    ("Phone Service", "phone_service", FLAG),
    ("Avg Monthly Long Distance Charges", "avg_monthly_long_distance_charges", DECIMAL),
    ("Multiple Lines", "multiple_lines", FLAG),
    ("Internet Service", "internet_service", TEXT),
    ("Internet Type", "internet_type", TEXT),
    ("Avg Monthly GB Download", "avg_monthly_gb_download", DECIMAL),
    ("Online Security", "online_security", FLAG),
    ("Online Backup", "online_backup", FLAG),
    ("Device Protection Plan", "device_protection_plan", FLAG),
    ("Premium Tech Support", "premium_tech_support", FLAG),
    ("Streaming TV", "streaming_tv", FLAG),
    ("Streaming Movies", "streaming_movies", FLAG),
    ("Streaming Music", "streaming_music", FLAG),
    ("Unlimited Data", "unlimited_data", FLAG),
    ("Contract", "contract", TEXT),
    ("Paperless Billing", "paperless_billing", FLAG),
    ("Payment Method", "payment_method", TEXT),
    ("Monthly Charge", "monthly_charge", DECIMAL),
    ("Total Charges", "total_charges", DECIMAL),
    ("Total Refunds", "total_refunds", DECIMAL),
    ("Total Extra Data Charges", "total_extra_data_charges", DECIMAL),
    ("Total Long Distance Charges", "total_long_distance_charges", DECIMAL),
])

STATUS = _spec("status", "status_raw", [
    ("CustomerID", "customer_id", TEXT),
    ("Count", "count", INTEGER),
    ("Quarter", "quarter", TEXT),
    ("Satisfaction Score", "satisfaction_score", INTEGER),
    ("Satisfaction Score Label", "satisfaction_score_label", TEXT),
    ("Customer Status", "customer_status", TEXT),
    ("Churn Label", "churn_label", FLAG),
    ("Churn Value", "churn_value", INTEGER),
    ("Churn Score", "churn_score", INTEGER),
    ("Churn Score Category", "churn_score_category", TEXT),
    ("CLTV", "cltv", DECIMAL),
    ("CLTV Category", "cltv_category", TEXT),
    ("Churn Category", "churn_category", TEXT),
    ("Churn Reason", "churn_reason", TEXT),
])

DEMOGRAPHICS = _spec("demographics", "demographics_raw", [
    ("CustomerID", "customer_id", TEXT),
    ("Count", "count", INTEGER),
    ("Gender", "gender", TEXT),
    ("Age", "age", INTEGER),
    ("Senior Citizen", "senior_citizen", FLAG),
    ("Married", "married", FLAG),
    ("Dependents", "dependents", FLAG),
    ("Number of Dependents", "number_of_dependents", INTEGER),
])

LOCATIONS = _spec("locations", "locations_raw", [
    ("CustomerID", "customer_id", TEXT),
    ("Count", "count", INTEGER),
    ("Country", "country", TEXT),
    ("State", "state", TEXT),
    ("City", "city", TEXT),
    ("Zip Code", "zip_code", TEXT),
    ("Lat Long", "lat_long", TEXT),
    ("Latitude", "latitude", DECIMAL),
    ("Longitude", "longitude", DECIMAL),
])

POPULATION = _spec("population", "zip_population_raw", [
    ("ID", "id", TEXT),
    ("Zip Code", "zip_code", TEXT),
    ("Population", "population", INTEGER),
])

ALL_TABLES = (SERVICES, STATUS, DEMOGRAPHICS, LOCATIONS, POPULATION)

# The exact header line a current services export carries.
SERVICES_HEADER = ";".join(SERVICES.raw_names)

# Number of fields of a well-formed services line.
SERVICES_FIELDS = len(SERVICES.columns)

# The spelling of the first header name that older exports use.
CUSTOMER_ID_ALIAS = "Customer ID"

# Flag tokens that mean true after trimming and lower-casing; any other text is false.
TRUTHY = ("y", "yes", "true", "t", "1")

# Byte-order mark some exports put before their header.
BOM = "\ufeff"


def spec(name: str) -> TableSpec:
    for s in ALL_TABLES:
        if s.name == name:
            return s
    raise KeyError(name)
