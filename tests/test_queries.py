"""Every query job against its DuckDB reference query over the same tables.

The odd tables hold NULLs, repeated rows and repeated keys; sf0.01 is a
regular scale.
"""

import pytest

from oracle import assert_same_rows, tables_dir
from realty_lake.jobs import columns, lake, people, quality, rules, sales

CHECKS = [
    (rules.normalize_phone, rules.NORMALIZE_PHONE_SQL),
    (rules.strip_name_title, rules.STRIP_NAME_TITLE_SQL),
    (rules.extract_state_of_addresses, rules.EXTRACT_STATE_SQL),
    (rules.batch_date_of_files, rules.BATCH_DATE_SQL),
    (rules.literal_path_date, rules.LITERAL_PATH_DATE_SQL),
    (rules.flatten_address, rules.FLATTEN_ADDRESS_SQL),
    (rules.landing_stamp, rules.LANDING_STAMP_SQL),
    (rules.cpf_check_digits, rules.CPF_CHECK_DIGITS_SQL),
    (rules.map_columns_udf, rules.MAP_COLUMNS_UDF_SQL),
    (sales.typed_sales, sales.TYPED_SALES_SQL),
    (sales.commission_by_agent_month, sales.COMMISSION_BY_AGENT_MONTH_SQL),
    (sales.top_agents_by_state, sales.TOP_AGENTS_BY_STATE_SQL),
    (sales.agent_monthly_rank, sales.AGENT_MONTHLY_RANK_SQL),
    (sales.monthly_state_moving_total, sales.MONTHLY_STATE_MOVING_TOTAL_SQL),
    (sales.state_month_rollup, sales.STATE_MONTH_ROLLUP_SQL),
    (sales.price_quantiles_by_state, sales.PRICE_QUANTILES_BY_STATE_SQL),
    (sales.price_outliers, sales.PRICE_OUTLIERS_SQL),
    (sales.state_share_shift, sales.STATE_SHARE_SHIFT_SQL),
    (sales.self_dealing_sales, sales.SELF_DEALING_SALES_SQL),
    (sales.settle_commissions, sales.SETTLE_COMMISSIONS_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.phone_format_profile, quality.PHONE_FORMAT_PROFILE_SQL),
    (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (quality.relanded_batch_diff, quality.RELANDED_BATCH_DIFF_SQL),
    (quality.batch_profile, quality.BATCH_PROFILE_SQL),
    (quality.late_partition_report, quality.LATE_PARTITION_REPORT_SQL),
    (quality.state_partition_profile, quality.STATE_PARTITION_PROFILE_SQL),
    (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
    (quality.plan_validation, quality.PLAN_VALIDATION_SQL),
    (quality.pending_batch_totals, quality.PENDING_BATCH_TOTALS_SQL),
    (quality.assign_round_robin, quality.ASSIGN_ROUND_ROBIN_SQL),
    (lake.land_raw_zone, lake.LAND_RAW_ZONE_SQL),
    (lake.table_shape, lake.TABLE_SHAPE_SQL),
    (lake.refresh_lake, lake.REFRESH_LAKE_SQL),
    (lake.sales_by_day_state, lake.SALES_BY_DAY_STATE_SQL),
    (lake.quarter_sales_by_state, lake.QUARTER_SALES_BY_STATE_SQL),
    (lake.lake_reconciliation, lake.LAKE_RECONCILIATION_SQL),
    (lake.land_pending_batches, lake.LAND_PENDING_BATCHES_SQL),
    (people.person_dimension, people.PERSON_DIMENSION_SQL),
    (people.phone_history_scd2, people.PHONE_HISTORY_SCD2_SQL),
    (people.name_variants_per_cpf, people.NAME_VARIANTS_PER_CPF_SQL),
    (people.repeat_buyers, people.REPEAT_BUYERS_SQL),
    (people.agent_client_reach, people.AGENT_CLIENT_REACH_SQL),
    (people.property_sales_history, people.PROPERTY_SALES_HISTORY_SQL),
    (people.property_latest_owner, people.PROPERTY_LATEST_OWNER_SQL),
    (people.ownership_chain_breaks, people.OWNERSHIP_CHAIN_BREAKS_SQL),
    (columns.map_columns_native, columns.MAP_COLUMNS_SQL),
    (columns.rename_file_column, columns.RENAME_COLUMN_SQL),
    (columns.drop_uncleaned_columns, columns.DROP_COLUMNS_SQL),
    (columns.strip_marker, columns.STRIP_COLUMN_MARKER_SQL),
    (columns.csv_scan, columns.CSV_SCAN_SQL),
    (columns.file_lineage, columns.FILE_LINEAGE_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[job.__name__ for job, _ in CHECKS])
def test_job_matches_reference(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_renaming_keeps_every_landed_row(spark):
    folder = tables_dir("odd")
    landed = spark.read.parquet(f"{folder}/landed_sales.parquet")
    renamed = columns.rename_file_column(spark, folder)
    assert renamed.count() == landed.count()
    assert renamed.columns == ["filepath" if c == "source_file" else c for c in landed.columns]
