"""The SQL views and functions agree with the DataFrame operators."""

from __future__ import annotations

from logwarden.operators import segments
from logwarden.operators.purge import check_predicate
from logwarden.plans.layout import Tables
from logwarden.plans.sql_catalog import register


def test_sql_functions_match_the_column_functions(spark, sf01):
    names = register(spark, sf01)
    assert {"event_log", "history", "log_files", "polls", "purge_rules", "segment_time"} <= set(names)
    via_sql = spark.sql("SELECT path, source, name, coalesce(segment_time(name), "
                        "TIMESTAMP_NTZ '3999-12-31 00:00:00') AS segment_time FROM log_files")
    via_df = segments.segment_times(Tables(sf01).log_files(spark))
    assert via_sql.exceptAll(via_df).count() == 0 and via_df.exceptAll(via_sql).count() == 0
    border_sql = spark.sql(
        "SELECT source, max(CASE WHEN is_valid_segment_name(file_name) THEN file_name END) AS border_file "
        "FROM event_log GROUP BY source")
    border_df = segments.file_border(Tables(sf01).event_log(spark)).select("source", "border_file")
    assert border_sql.exceptAll(border_df).count() == 0
    cut = spark.sql("SELECT retention_cutoff(TIMESTAMP_NTZ '2025-12-17 23:00:00', 20) AS c").first().c
    assert cut == "20251127230000.lgp"


def test_purge_rules_may_call_the_sql_functions(spark, sf01):
    register(spark, sf01)
    assert check_predicate(spark, "segment_time(file_name) < TIMESTAMP_NTZ '2025-12-01 00:00:00'") is None
