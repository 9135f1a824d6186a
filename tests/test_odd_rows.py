"""The brute-force checks again, on the copy with nulls, repeated rows and repeated keys."""

from tests import test_html_pages as pages
from tests import test_runs as runs
from tests import test_wide_view as wide


def test_repeated_runs_on_odd_rows(spark, odd):
    runs.test_until_complete_matches_simulated_runs(spark, odd)


def test_page_readings_on_odd_rows(spark, odd):
    pages.test_tables_match_independent_reading(spark, odd)
    pages.test_totals_and_details_match_independent_reading(spark, odd)
    pages.test_page_parse_matches_independent_assembly(spark, odd)
    pages.test_gross_by_year_matches_independent_assembly(spark, odd)


def test_wide_view_on_odd_rows(spark, odd):
    wide.test_wide_view_matches_parts(spark, odd)


def test_streams_in_shuffled_waves_on_odd_rows(spark, odd, scratch):
    import os

    from tests import test_streaming as streams
    from tests.oracle import compare
    for i, (job, sql) in enumerate(streams.CASES):
        assert compare(streams.run_in_waves(spark, odd, os.path.join(scratch, str(i)), job),
                       odd, sql) is None
    streams.test_box_office_stream_matches_batch_parse(spark, odd, os.path.join(scratch, "pages"))
