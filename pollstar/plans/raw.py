"""Jobs over the raw survey exports: field mapping, cleaning, parsing,
acceptance, respondent histories, audits and dimensions.

All of them start from both export layouts mapped onto the canonical fields.
Cleaning and parsing are native expressions evaluated in the scan's stage.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from pollstar.functions import clean_items, clean_text, parse_money, parse_years, percent_of, rounded_mean
from pollstar.operators.aggregates import count_distinct_by, one_row
from pollstar.operators.dimensions import build_dimension, label_counts, merge_dimension
from pollstar.operators.latest import distinct_positions, latest_per_key, versions
from pollstar.operators.ranking import least_at_half
from pollstar.operators.records import (BAD_ID, MISSING_ID_OR_COUNTRY, classify, clean_fields,
                                        first_non_empty, survey_records, typed_records)
from pollstar.schema import DIMENSIONS, FIELDS, FILE_ORDER, TEXT_ATTRIBUTES
from pollstar.session import new_work_dir
from pollstar.sources import read_exports, read_table
from pollstar.sources.tables import write_table


def resolved(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both layouts mapped onto the twelve canonical fields, raw values kept."""
    return survey_records(current, legacy).drop("layout")


def cleaned(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every canonical field cleaned: outer white space removed, blank as null."""
    return clean_fields(resolved(current, legacy)).drop("exported_at")


def compensation(current: DataFrame, legacy: DataFrame) -> DataFrame:
    value, overflow = parse_money("comp_text")
    return resolved(current, legacy).select("source_file", "line_no", "comp_text",
                                            value.alias("salary"), overflow.alias("overflow"))


def experience_years(current: DataFrame, legacy: DataFrame) -> DataFrame:
    value, overflow = parse_years("years_text")
    return resolved(current, legacy).select("source_file", "line_no", "years_text",
                                            value.alias("years"), overflow.alias("overflow"))


def response_ids(current: DataFrame, legacy: DataFrame) -> DataFrame:
    from pollstar.functions import parse_id
    value, status = parse_id("response_id_text")
    return resolved(current, legacy).select("source_file", "line_no", "response_id_text",
                                            value.alias("response_id"), status.alias("status"))


def language_lists(current: DataFrame, legacy: DataFrame) -> DataFrame:
    return resolved(current, legacy).select(
        "source_file", "line_no",
        clean_items("language_worked_with").alias("worked_items"),
        clean_items("language_want_to_work_with").alias("wanted_items"))


def first_non_empty_experience(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Years taken from the first non-blank years header, by value."""
    frames = [df.select("source_file", "line_no", first_non_empty(df).alias("years_text"))
              for df in (current, legacy)]
    both = frames[0].unionByName(frames[1])
    value, _ = parse_years("years_text")
    return both.select("source_file", "line_no", "years_text", value.alias("years"))


def acceptance(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every record with its acceptance decision and reason."""
    return classify(resolved(current, legacy)).select(
        "source_file", "line_no", "response_id", "accepted", "reject_reason")


def quarantine_rows(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Rejected records, raw fields kept, with their reason."""
    return (classify(resolved(current, legacy)).where(~F.col("accepted"))
            .select("source_file", "line_no", "exported_at", "reject_reason", *FIELDS))


def reject_invalid_responses(current: DataFrame, legacy: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected records to the new folder ``quarantine_path`` and return every decision."""
    write_table(quarantine_rows(current, legacy), quarantine_path)
    return acceptance(current, legacy)


def accepted_records(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Typed accepted records, re-delivered copies included."""
    return typed_records(survey_records(current, legacy)).where(F.col("accepted"))


LATEST_COLUMNS = ["country", "employment", "developer_type", "salary", "years", *TEXT_ATTRIBUTES]


def latest_accepted(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per respondent the last accepted record in file order, whole and typed."""
    last = latest_per_key(accepted_records(current, legacy), "response_id", LATEST_COLUMNS)
    return last.select("response_id", "source_file", "line_no", "exported_at", "records",
                       *LATEST_COLUMNS)


def duplicate_responses(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Respondents with two or more accepted positions, with copy and file counts."""
    accepted = classify(survey_records(current, legacy)).where(F.col("accepted"))
    per_position = (accepted.groupBy("response_id", "source_file", "line_no")
                    .agg(F.count(F.lit(1)).alias("n"), F.max("exported_at").alias("exported_at"),
                         F.max(F.col("layout") == "legacy").alias("legacy")))
    files = count_distinct_by(per_position, ["response_id"], ["source_file"], "files")
    summary = (per_position.groupBy("response_id")
               .agg(F.count(F.lit(1)).alias("positions"),
                    (F.sum("n") - F.count(F.lit(1))).alias("copies"),
                    F.max("legacy").alias("in_legacy"),
                    F.min("exported_at").alias("first_exported_at"),
                    F.max("exported_at").alias("last_exported_at"),
                    F.max(F.struct(*FILE_ORDER)).alias("w"))
               .where(F.col("positions") >= 2))
    return (summary.join(files, "response_id")
            .select("response_id", "positions", "copies", "files", "in_legacy",
                    "first_exported_at", "last_exported_at",
                    F.col("w.source_file").alias("winner_file"),
                    F.col("w.line_no").alias("winner_line")))


def response_history(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Each respondent's accepted positions numbered in file order."""
    accepted = classify(survey_records(current, legacy)).where(F.col("accepted"))
    pos = distinct_positions(accepted.select("response_id", "source_file", "line_no", "exported_at",
                                             "layout", clean_text("country").alias("country")))
    v = versions(pos, "response_id")
    return v.select("response_id", F.col("version").cast("int"), "source_file", "line_no",
                    "exported_at", "layout", "country", "is_current")


def load_audit(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Records read, accepted and skipped by reason; distinct respondents and labels."""
    return audit_counts(classify(survey_records(current, legacy)))


def audit_counts(records: DataFrame) -> DataFrame:
    """One row of load counts over classified records (see ``load_audit``)."""
    counts = records.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("skipped"),
        F.count_if(F.col("reject_reason") == MISSING_ID_OR_COUNTRY).alias("skipped_missing"),
        F.count_if(F.col("reject_reason") == BAD_ID).alias("skipped_bad_id"))
    respondents = (records.where(F.col("accepted")).select("response_id").distinct()
                   .agg(F.count(F.lit(1)).alias("respondents")))
    labels = []
    for name, out in (("country", "countries"), ("employment", "employment_types"),
                      ("developer_type", "developer_types")):
        labels.append(records.select(clean_text(name).alias("v")).where(F.col("v").isNotNull())
                      .distinct().agg(F.count(F.lit(1)).alias(out)))
    row = one_row([counts, respondents, *labels])
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in row.columns])


def batch_audit(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per export file: records read, accepted, skipped, respondents, superseded."""
    records = classify(survey_records(current, legacy))
    per_file = records.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("skipped"))
    accepted = records.where(F.col("accepted"))
    respondents = count_distinct_by(accepted, ["source_file"], ["response_id"], "respondents")
    pos = distinct_positions(accepted.select("response_id", *FILE_ORDER))
    winners = (pos.groupBy("response_id").agg(F.max(F.struct(*FILE_ORDER)).alias("w"))
               .select("response_id", F.col("w.source_file").alias("source_file"),
                       F.col("w.line_no").alias("line_no")))
    superseded = (pos.join(winners, ["response_id", "source_file", "line_no"], "left_anti")
                  .groupBy("source_file").agg(F.count(F.lit(1)).alias("superseded")))
    return (per_file.join(respondents, "source_file", "left").join(superseded, "source_file", "left")
            .select("source_file", "exported_at", "records_read", "accepted", "skipped",
                    F.coalesce("respondents", F.lit(0)).alias("respondents"),
                    F.coalesce("superseded", F.lit(0)).alias("superseded")))


def _labels_by_dimension(current: DataFrame, legacy: DataFrame) -> dict[str, DataFrame]:
    fields = clean_fields(survey_records(current, legacy),
                          fields=[v[0] for v in DIMENSIONS.values()])
    return {name: label_counts(fields, spec[0]) for name, spec in DIMENSIONS.items()}


def build_dimensions(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every dimension numbered from scratch, labels in code-point order."""
    parts = [build_dimension(labels).select(F.lit(name).alias("dimension"), "id", "label", "records")
             for name, labels in _labels_by_dimension(current, legacy).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def merge_dimensions(current: DataFrame, legacy: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Stored dimensions plus labels first seen in the exports."""
    parts = []
    for name, labels in _labels_by_dimension(current, legacy).items():
        _, table, id_col, label_col = DIMENSIONS[name]
        merged = merge_dimension(stored[table], labels, id_col, label_col)
        parts.append(merged.select(F.lit(name).alias("dimension"), "id", "label", "is_new",
                                   F.col("records").cast("bigint")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_submissions(current: DataFrame, delay_days: int = 3) -> DataFrame:
    """Per current export file: records, late ones, ones without time, largest lag."""
    pos = distinct_positions(current.select("source_file", "line_no", "exported_at", "submitted_at"))
    lag_hours = (F.unix_micros("exported_at") - F.unix_micros("submitted_at")) / F.lit(3_600_000_000.0)
    cutoff = F.col("exported_at") - F.make_dt_interval(days=F.lit(delay_days))
    return pos.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("submitted_at") < cutoff).alias("late"),
        F.count_if(F.col("submitted_at").isNull()).alias("no_time"),
        F.max(lag_hours).cast("double").alias("max_lag_hours"))


def _wave_latest(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per (wave, respondent) the last accepted record of that wave."""
    accepted = accepted_records(current, legacy).withColumn(
        "wave_key", F.struct("layout", "response_id"))
    last = latest_per_key(accepted, "wave_key", ["country", "salary", "language_worked_with"], count_name=None)
    return last.select(F.col("wave_key.layout").alias("wave"), F.col("wave_key.response_id").alias("response_id"),
                       "country", "salary", "language_worked_with")


def technology_trend_by_wave(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Share of respondents listing each technology, older wave against current."""
    latest = _wave_latest(current, legacy).select(
        "wave", "response_id", clean_items("language_worked_with").alias("items"))
    with_items = latest.where(F.size("items") > 0)
    totals = with_items.groupBy("wave").agg(F.count(F.lit(1)).alias("total"))
    users = (with_items.select("wave", F.explode(F.array_distinct("items")).alias("technology"))
             .groupBy("wave", "technology").agg(F.count(F.lit(1)).alias("users")))
    share = (users.join(F.broadcast(totals), "wave")
             .select("technology", "wave", percent_of("users", "total").alias("share")))
    pivot = share.groupBy("technology").agg(
        F.max(F.when(F.col("wave") == "legacy", F.col("share"))).alias("legacy_share"),
        F.max(F.when(F.col("wave") == "current", F.col("share"))).alias("current_share"))
    zero = F.lit(0).cast("decimal(5,2)")
    return pivot.select(
        "technology",
        F.coalesce("legacy_share", zero).alias("legacy_share"),
        F.coalesce("current_share", zero).alias("current_share"),
        (F.coalesce("current_share", zero) - F.coalesce("legacy_share", zero)).cast("decimal(6,2)")
        .alias("change"))


def salary_trend_by_wave(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Median and mean pay per (country, wave) over each wave's latest records."""
    rows = _wave_latest(current, legacy).where(F.col("salary").isNotNull())
    stats = rows.groupBy("country", "wave").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("salary").alias("total"))
    median = least_at_half(rows, ["country", "wave"], "salary", "median_salary")
    return stats.join(median, ["country", "wave"]).select(
        "country", "wave", "respondents", "median_salary",
        rounded_mean("total", "respondents").alias("mean_salary"))


# -- label variants --------------------------------------------------------------------------

def _variant_key_udf():
    """NFC form, then full Unicode lower-casing (a vectorised pandas UDF)."""
    def variant_key(labels: pd.Series) -> pd.Series:
        return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())

    return F.pandas_udf(variant_key, StringType())


def label_variants(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Country labels that differ from another label only by case or Unicode form.

    Only distinct labels reach Python (NFC has no native Spark expression).
    """
    labels = label_counts(clean_fields(survey_records(current, legacy), fields=["country"]), "country")
    keyed = labels.withColumn("variant_key", _variant_key_udf()("label"))
    shared = (keyed.groupBy("variant_key").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
              .select("variant_key"))
    return keyed.join(shared, "variant_key").select("variant_key", "label", "records")


# -- runners ---------------------------------------------------------------------------------

def run_resolve_survey_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolved(*read_exports(spark, base_dir))


def run_clean_survey_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(*read_exports(spark, base_dir))


def run_parse_compensation(spark: SparkSession, base_dir: str) -> DataFrame:
    return compensation(*read_exports(spark, base_dir))


def run_parse_experience_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return experience_years(*read_exports(spark, base_dir))


def run_parse_response_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return response_ids(*read_exports(spark, base_dir))


def run_split_language_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_lists(*read_exports(spark, base_dir))


def run_first_non_empty_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_non_empty_experience(*read_exports(spark, base_dir))


def run_reject_invalid_responses(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    path = quarantine_path or new_work_dir(spark, "quarantine")
    return reject_invalid_responses(*read_exports(spark, base_dir), path)


def run_latest_accepted_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_accepted(*read_exports(spark, base_dir))


def run_duplicate_response_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_responses(*read_exports(spark, base_dir))


def run_response_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return response_history(*read_exports(spark, base_dir))


def run_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_audit(*read_exports(spark, base_dir))


def run_batch_audit_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_audit(*read_exports(spark, base_dir))


def run_build_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dimensions(*read_exports(spark, base_dir))


def run_merge_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = {t: read_table(spark, base_dir, t) for t in ("country_dim", "employment_dim", "dev_type_dim")}
    return merge_dimensions(*read_exports(spark, base_dir), stored)


def run_late_submission_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_submissions(read_table(spark, base_dir, "survey_export"))


def run_technology_trend_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    return technology_trend_by_wave(*read_exports(spark, base_dir))


def run_salary_trend_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_trend_by_wave(*read_exports(spark, base_dir))


def run_label_variants_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_variants(*read_exports(spark, base_dir))
