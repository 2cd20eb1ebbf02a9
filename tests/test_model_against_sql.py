"""Staging, current rows, star schema and questions compared with reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from support import assert_same, duck, sf_dir
from starbrew.plans import audits, questions, staging, star

CASES = [
    (staging.run_stage_records, staging.STAGE_RECORDS_SQL, False),
    (staging.run_stage_records_strict, staging.STAGE_RECORDS_STRICT_SQL, False),
    (star.run_latest_per_key, star.LATEST_PER_KEY_SQL, False),
    (star.run_build_type_dimension, star.BUILD_TYPE_DIMENSION_SQL, False),
    (star.run_build_geo_dimension, star.BUILD_GEO_DIMENSION_SQL, False),
    (star.run_build_entity_table, star.BUILD_ENTITY_TABLE_SQL, False),
    (star.run_build_entity_table_null_safe, star.BUILD_ENTITY_TABLE_NULL_SAFE_SQL, False),
    (star.run_denormalize_star, star.DENORMALIZE_STAR_SQL, False),
    (questions.run_top_region, questions.TOP_REGION_SQL, True),
    (questions.run_top_regions, questions.TOP_REGIONS_SQL, True),
    (questions.run_top_regions_null_safe, questions.TOP_REGIONS_NULL_SAFE_SQL, True),
    (questions.run_segment_count, questions.SEGMENT_COUNT_SQL, True),
    (questions.run_region_distribution, questions.REGION_DISTRIBUTION_SQL, True),
    (questions.run_prefix_by_region, questions.PREFIX_BY_REGION_SQL, True),
    (questions.run_prefix_by_city, questions.PREFIX_BY_CITY_SQL, True),
    (questions.run_ranked_chart_data, questions.RANKED_CHART_DATA_SQL, False),
    (questions.run_highlight_chart_data, questions.HIGHLIGHT_CHART_DATA_SQL, False),
    (questions.run_classify_prefix, questions.CLASSIFY_PREFIX_SQL, False),
    (questions.run_type_counts, questions.TYPE_COUNTS_SQL, True),
    (questions.run_country_counts, questions.COUNTRY_COUNTS_SQL, True),
    (questions.run_country_type_matrix, questions.COUNTRY_TYPE_MATRIX_SQL, False),
    (questions.run_top_regions_per_country, questions.TOP_REGIONS_PER_COUNTRY_SQL, False),
    (questions.run_preview_rows, questions.PREVIEW_ROWS_SQL, True),
    (questions.run_place_case_variants, questions.PLACE_CASE_VARIANTS_SQL, False),
    (questions.run_city_namesakes, questions.CITY_NAMESAKES_SQL, False),
    (audits.run_row_count_report, audits.ROW_COUNT_REPORT_SQL, True),
    (audits.run_missing_key_audit, audits.MISSING_KEY_AUDIT_SQL, False),
    (audits.run_missing_key_rows, audits.MISSING_KEY_ROWS_SQL, False),
    (audits.run_unique_key_check, audits.UNIQUE_KEY_CHECK_SQL, False),
    (audits.run_unreferenced_geo, audits.UNREFERENCED_GEO_SQL, False),
    (audits.run_category_variants, audits.CATEGORY_VARIANTS_SQL, False),
    (audits.run_coordinate_audit, audits.COORDINATE_AUDIT_SQL, False),
    (audits.run_batch_row_counts, audits.BATCH_ROW_COUNTS_SQL, False),
    (audits.run_batch_changes, audits.BATCH_CHANGES_SQL, False),
    (audits.run_distinct_raw_rows, audits.DISTINCT_RAW_ROWS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    data = sf_dir(scale)
    assert_same(job(spark, data), duck(data), sql, ordered=ordered)
