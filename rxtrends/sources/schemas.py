"""Schemas of the input files and tables, with columns in file order."""

# Maps each report column to its header name in the report files.
REPORT_HEADERS = {
    "utilization_type": "Utilization Type",
    "state": "State",
    "labeler_code": "Labeler Code",
    "product_code": "Product Code",
    "package_size": "Package Size",
    "year": "Year",
    "quarter": "Quarter",
    "product_name": "Product Name",
    "suppression_used": "Suppression Used",
    "units": "Units Reimbursed",
    "prescriptions": "Number of Prescriptions",
    "total_amount": "Total Amount Reimbursed",
    "medicaid_amount": "Medicaid Amount Reimbursed",
    "non_medicaid_amount": "Non Medicaid Amount Reimbursed",
    "quarter_begin": "Quarter Begin",
    "quarter_begin_date": "Quarter Begin Date",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "location": "Location",
    "ndc": "NDC",
}
REPORT_COLUMNS = tuple(REPORT_HEADERS)

OPIOID_COLUMNS = ("ndc", "drug", "strength_per_unit", "mme_factor")

PRODUCT_COLUMNS = (
    "proprietary_name",
    "ndc_package_code",
    "strength",
    "dosage_form",
    "route",
    "application_no",
    "labeler_name",
    "product_ndc",
    "nonproprietary_name",
    "substance_name",
    "product_type",
    "start_marketing_date",
    "end_marketing_date",
    "market_category",
    "package_description",
    "pharm_class",
    "dea",
    "sample_package",
    "certified_through",
)

# Schemas of the Parquet tables that a data folder may contain.
TABLE_SCHEMAS = {
    "utilization": dict.fromkeys(REPORT_COLUMNS, "string"),
    "utilization_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "opioid_catalog": dict(
        zip(OPIOID_COLUMNS, ("string", "string", "double", "double"))
    ),
    "product_catalog": dict.fromkeys((*PRODUCT_COLUMNS, "list_name"), "string"),
    "catalog_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "series_lines": {
        "line_id": "bigint",
        "folder": "string",
        "start_year": "int",
        "line": "string",
    },
    "pair_lines": {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "line": "string",
    },
    "state_population": {"state": "string"},
    "restatements": {
        "restatement_id": "bigint",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
        "change_type": "string",
        "utilization_type": "string",
        "state": "string",
        "ndc": "string",
        "year": "int",
        "quarter": "int",
        "suppression_used": "boolean",
        "units": "double",
        "prescriptions": "bigint",
        "total_amount": "double",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
