import pytest

from tests.building import BROADCAST_DISABLED
from tests.comparing import assert_matches_sql
from tillhouse.reports import expected_sql, queries
from tillhouse.reports.customers import rfm_scores
from tillhouse.star.model import build_star_from_extract


@pytest.mark.parametrize("query", [queries.customer_rfm_scores])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_rfm_scores_match_sql_with_partitioned_sort(spark, sample_dir, broadcast_up_to):
    broadcast_up_to(BROADCAST_DISABLED)
    assert_matches_sql(
        rfm_scores(build_star_from_extract(spark, sample_dir), hot_rows=100),
        expected_sql.RFM_SCORES,
        sample_dir,
    )
