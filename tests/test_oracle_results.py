"""Result jobs against DuckDB statements of the same computation."""

import pytest

from shoal.plans import results as pr
from tests.oracle import assert_same, duck

CASES = [
    (pr.add_f1, pr.ADD_F1_SQL),
    (pr.filter_in, pr.FILTER_IN_SQL),
    (pr.select_unmarked, pr.SELECT_UNMARKED_SQL),
    (pr.ingest_validation_results, pr.INGESTED_RESULTS_SQL),
    (pr.pivot_cases, pr.PIVOT_CASES_SQL),
    (pr.compare_cases, pr.COMPARE_CASES_SQL),
    (pr.group_stats, pr.GROUP_STATS_SQL),
    (pr.dataset_stats, pr.DATASET_STATS_SQL),
    (pr.pair_cohorts, pr.PAIR_COHORTS_SQL),
    (pr.summarize_comparison, pr.SUMMARIZE_COMPARISON_SQL),
    (pr.format_comparison_report, pr.FORMAT_COMPARISON_REPORT_SQL),
    (pr.model_size_report, pr.MODEL_SIZE_REPORT_SQL),
    (pr.append_results, pr.APPEND_RESULTS_SQL),
    (pr.model_family_stats, pr.MODEL_FAMILY_STATS_SQL),
    (pr.mean_curve, pr.MEAN_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, job, sql, table_set):
    root = f"{data_dir}/{table_set}"
    assert_same(job(spark, root), duck(root, sql))
