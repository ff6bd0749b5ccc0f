"""Test that jobs preserve the configuration of an externally created SparkSession."""

import pytest

from caseflow.jobs import JOBS
from caseflow.session import resolve_with_settings, setting
from caseflow.storage.workspace import SHUFFLE_CLEANUP_SETTING
from tests.comparison import tuples


@pytest.mark.parametrize("name", ["apply_rule_table", "latest_capture"])
def test_job_leaves_session_config_unchanged(spark, odd_dir, name):
    session = spark.newSession()
    session.conf.unset("spark.sql.icu.caseMappings.enabled")
    conf_before = session.conf.getAll
    JOBS[name](session, odd_dir)
    assert session.conf.getAll == conf_before


def test_temporary_setting_does_not_override_explicit_config(spark):
    session = spark.newSession()
    with setting(session, SHUFFLE_CLEANUP_SETTING, "true"):
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    with setting(session, SHUFFLE_CLEANUP_SETTING, "true"):
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_expressions_retain_settings_from_resolution_time(spark):
    result_df = resolve_with_settings(
        spark.range(1),
        {"spark.sql.ansi.enabled": "false"},
        lambda df: df.selectExpr("1 / id AS x"),
    )
    assert result_df.sparkSession is spark
    assert tuples(result_df) == [(None,)]
