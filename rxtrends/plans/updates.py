"""Incremental updates to the stored reports, series and drug catalogs.

Each job writes its base snapshot to the output directory once. Later runs against that directory
apply only new changes, and an interrupted run resumes where it stopped. If the snapshot's source
files have changed, it is rebuilt and all corrections are reapplied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, get, lit, posexplode, struct

from rxtrends.domain import OPIOID, REPORT_KEY
from rxtrends.functions.drug_codes import ndc_from_listed_code
from rxtrends.functions.times import utc_month
from rxtrends.operators import restatements
from rxtrends.operators.series import pack_series
from rxtrends.plans.inputs import load_catalog, load_clean_reports
from rxtrends.session import checkpoint
from rxtrends.sources.data_folder import compute_input_version, load, load_list_lines
from rxtrends.sources.folders import prepare_output_dir
from rxtrends.sources.keyed_table import KeyedTable, content_hash
from rxtrends.sources.list_files import parse_opioid_lines

_DRUG_YEAR = ("ndc", "year")


def merge_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrected, withdrawn and late-arriving reports into the ``report_ledger`` table.

    The most recently submitted message for each key takes precedence, regardless of arrival order.
    """
    base_df = restatements.initialize_ledger(load_clean_reports(spark, data_dir))
    messages_df = restatements.filter_valid_messages(
        load(spark, data_dir, "restatements")
    )
    latest_df = restatements.get_latest_messages(messages_df)
    ledger = KeyedTable(
        spark, f"{prepare_output_dir(spark, output_dir)}/report_ledger", REPORT_KEY
    )
    ledger.create(base_df, compute_input_version(spark, data_dir, "utilization"))
    _upsert_messages(ledger, checkpoint(latest_df))
    return restatements.get_current_reports(ledger.read())


def refresh_trends_after_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the national opioid series in ``opioid_series`` from monthly batches of messages.

    The table has one row per drug and year, and each batch re-aggregates only the affected rows.
    Returns each drug's yearly units before the first batch and after the last.
    """
    opioids_df = load_catalog(spark, data_dir, [OPIOID]).select("ndc").distinct()
    base_df = restatements.initialize_ledger(load_clean_reports(spark, data_dir)).join(
        opioids_df, "ndc", "left_semi"
    )
    messages_df = restatements.filter_valid_messages(
        load(spark, data_dir, "restatements")
    )
    output_root = prepare_output_dir(spark, output_dir)

    ledger = KeyedTable(spark, f"{output_root}/opioid_ledger", REPORT_KEY)
    series_table = KeyedTable(spark, f"{output_root}/opioid_series", _DRUG_YEAR)
    version = compute_input_version(spark, data_dir, "utilization", "opioid_catalog")
    ledger.create(base_df, version)
    series_table.create(_sum_yearly_units(ledger.read_first()), version)

    monthly_df = messages_df.withColumn("month", utc_month(col("received_at")))
    latest_df = restatements.get_latest_messages(monthly_df, by=["month"])
    opioid_messages_df = checkpoint(latest_df.join(opioids_df, "ndc", "left_semi"))
    batch_hashes_df = opioid_messages_df.groupBy("month").agg(
        content_hash("restatement_id")
    )
    for month, batch_hash in sorted(batch_hashes_df.collect()):
        batch_id = f"{month:%Y-%m}-{batch_hash}"
        batch_df = opioid_messages_df.filter(col("month") == month)
        _upsert_messages(ledger, batch_df, batch_id)
        series_table.upsert(
            _sum_yearly_units(ledger.read_matching(batch_df.select(*_DRUG_YEAR))),
            batch_id,
        )
    return _compare_yearly_units(series_table.read_first(), series_table.read())


def merge_catalog_supplement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised and newly listed opioids into ``opioid_list``, keeping one entry per drug.

    A drug's last supplement entry takes precedence. If it has none, the catalog entry with the
    highest strength per unit is kept.
    """
    catalog_df = load(spark, data_dir, "opioid_catalog")
    catalog_df = catalog_df.withColumn("ndc", ndc_from_listed_code(col("ndc"))).dropna(
        subset="ndc"
    )
    incoming_df = parse_opioid_lines(load_list_lines(spark, data_dir, OPIOID)).accepted
    table = KeyedTable(
        spark, f"{prepare_output_dir(spark, output_dir)}/opioid_list", ["ndc"]
    )
    base_df = _deduplicate_catalog_entries(catalog_df).withColumn("origin", lit("kept"))
    table.create(base_df, compute_input_version(spark, data_dir, "opioid_catalog"))

    supplement_df = _deduplicate_catalog_entries(incoming_df, "file_name", "line_no")
    existing_df = table.read_first().select("ndc", lit("replaced").alias("origin"))
    table.upsert(
        supplement_df.join(existing_df, "ndc", "left").fillna({"origin": "added"})
    )
    return table.read()


def _upsert_messages(
    ledger: KeyedTable, latest: DataFrame, batch_id: str | None = None
) -> None:
    existing_df = ledger.read_matching(latest.select(*REPORT_KEY))
    ledger.upsert(restatements.compute_ledger_changes(existing_df, latest), batch_id)


def _sum_yearly_units(ledger_df: DataFrame) -> DataFrame:
    """Sum units per drug and year.

    ``reported`` is false if all of the group's reports were added and later withdrawn.
    """
    is_reported = bool_or(col("in_base") | col("units").isNotNull()).alias("reported")
    return ledger_df.groupBy(*_DRUG_YEAR).agg(
        F.sum("units").alias("units"), is_reported
    )


def _compare_yearly_units(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    offset = col("offset")
    before_series_df = pack_series(before_df, ["ndc"]).select(
        "ndc", col("units").alias("before")
    )
    return (
        pack_series(after_df.filter("reported"), ["ndc"])
        .join(before_series_df, "ndc", "left")
        .select("*", posexplode("units").alias("offset", "units_after"))
        .select(
            "ndc",
            (col("start_year") + offset).alias("year"),
            coalesce(get("before", offset), lit(0.0)).alias("units_before"),
            "units_after",
        )
    )


def _deduplicate_catalog_entries(
    entries_df: DataFrame, *priority_columns: str
) -> DataFrame:
    entry = struct(*priority_columns, "strength_per_unit", "mme_factor", "drug")
    return (
        entries_df.groupBy("ndc")
        .agg(F.max(entry).alias("entry"))
        .select("ndc", "entry.drug", "entry.strength_per_unit", "entry.mme_factor")
    )
