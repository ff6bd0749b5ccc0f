"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from caseflow.jobs import JOBS
from caseflow.plans.bronze.responses import deduplicate_pages
from caseflow.sources.inputs import read_input


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    """Return a function that captures a job's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(job_name: str) -> str:
        JOBS[job_name](session, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_movement_scans(plan: str) -> list[str]:
    return re.findall(r"Location: .*case_movements.*\n(?:.+\n)+", plan)


@pytest.mark.parametrize(
    "name",
    [
        "appeal_window_attribution",
        "case_dimension",
        "incident_incidence",
        "keyset_paging",
        "proxy_window_sweep",
        "relief_case_precedence",
        "unit_backlog_by_year",
        "unit_type_effect_size",
    ],
)
def test_pairwise_and_ranking_jobs_avoid_cross_joins_and_unpartitioned_windows(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize("name", ["case_mart", "grant_duration", "proxy_window_sweep"])
def test_milestones_use_single_column_pruned_movement_scan(plan_of, name):
    (scan,) = find_movement_scans(plan_of(name))
    assert "complementos:array<struct<nome:string,descricao:string>>" in scan
    assert "ingestion_timestamp" not in scan and "tribunal_origem" not in scan


def test_filters_are_pushed_down_to_file_scans(plan_of):
    assert "EqualTo(movimento_codigo,11010)" in plan_of("first_order_in_window")
    assert "EqualTo(classe_codigo,128)" in plan_of("out_of_court_by_outcome")


@pytest.mark.parametrize(
    "name", ["parse_case_documents", "case_subject_bridge", "incident_fact"]
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_pages_with_single_response_are_not_shuffled(spark, odd_dir, capsys):
    deduplicate_pages(read_input(spark, odd_dir, "search_pages")).explain("formatted")
    plan_sections = capsys.readouterr().out.split("\n\n")
    assert (
        sum(") Exchange" in section and "body#" in section for section in plan_sections)
        == 1
    )
    single_response_branch = plan_sections[0].split("Union")[1].split("\n   +- ")[0]
    assert (
        "Window" not in single_response_branch
        and "BroadcastHashJoin" in single_response_branch
    )


def test_filter_on_parsed_document_does_not_reparse_json(plan_of):
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(lists", plan_of("capture_scope_filter")
            )
        )
        == 1
    )


def test_rules_share_lowercased_text_in_single_projection(plan_of):
    plan_sections = [
        section
        for section in plan_of("classify_movements").split("\n\n")
        if "lower(movimento_nome" in section
    ]
    assert [section.split()[1] for section in plan_sections] == ["Project"]
