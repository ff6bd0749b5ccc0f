"""Tests comparing the research queries with hand-calculated results on a small set of synthetic cases."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from caseflow.jobs import JOBS
from tests.builders import (
    date_after_filing,
    capture,
    make_case,
    make_case_number,
    append_input_tables,
    make_document,
    make_movement,
)
from tests.comparison import tuples

GRANT = {"code": 12444}
ORDER = {"code": 11010}
DECREE = {"code": 202}
EXTINCTION = {"code": 456}
APPROVAL = {"name": "Homologado o plano"}
CLOSING = {"name": "Arquivamento"}
CONCEDED = {"name": "Liminar deferida"}
DENIED = {"name": "Liminar indeferida"}
SPECIALISED_COURT = {
    "orgao_julgador_codigo": 2,
    "orgao_julgador_nome": "Vara Empresarial",
}
NO_UNIT = {"orgao_julgador_codigo": None}
FORMER_LAW = {"filed": date(2005, 6, 8)}

# Each entry: (class code, case number root, column overrides, movements by day offset from 2020-01-01).
CASES = [
    (129, 1, SPECIALISED_COURT, [(0, CONCEDED), (15, ORDER), (195, APPROVAL)]),
    (129, 1, SPECIALISED_COURT, [(30, GRANT), (211, DECREE)]),
    (129, 3, {}, [(-4, DENIED), (30, GRANT), (500, EXTINCTION)]),
    (129, 4, {}, [(180, ORDER)]),
    (129, 5, NO_UNIT, [(-10, GRANT), (-20, DECREE)]),
    (129, 6, {}, [(100, DECREE)]),
    (129, 7, {}, [(2, DECREE)]),
    (129, 8, {}, []),
    (129, 9, FORMER_LAW, [(1, GRANT)]),
    (108, 10, {}, [(0, DECREE), (1, CLOSING)]),
    (108, 11, {}, [(0, DECREE), (2, CLOSING)]),
    (108, 12, {}, [(0, DECREE), (4, CLOSING)]),
    (108, 13, {}, [(0, DECREE), (10, EXTINCTION)]),
    (108, 14, {"filed": None}, [(0, DECREE), (50, EXTINCTION)]),
    (108, 15, {}, [(9, DECREE), (5, CLOSING)]),
    (108, 16, {}, [(2400, ORDER)]),
    (128, 20, {}, [(40, APPROVAL)]),
    (128, 21, {}, [(60, DECREE), (70, CLOSING)]),
    (128, 22, {}, [(80, CLOSING)]),
    (128, 23, {"filed": date(2026, 9, 3)}, []),
    (111, 1, {}, []),
    (114, 1, {"filed": None}, []),
    (38, 1, {}, []),
    (114, 3, {}, []),
    (114, 20, {}, []),
    (12134, 1, {"filed": date_after_filing(-5)}, [(-3, DENIED), (-2, CONCEDED)]),
    (12084, 3, {"filed": date_after_filing(1)}, [(2, DENIED)]),
    (12084, 30, {"filed": None}, []),
    (202, 1, {"filed": date_after_filing(106)}, []),
    (202, 6, {"filed": date_after_filing(1)}, []),
    (202, 31, {}, []),
]

EXPECTED_FIGURES = {
    "grant_duration": [(8, 5, 1, 4, 15, 63.8, 30, 180)],
    "grant_window_edges": [(5, 1, 1, 20.0, 20.0, 16.7, 30)],
    "stay_duration": [(5, 2, 50.0, 180.5, 180, 181)],
    "stay_upper_bound": [(3, 277.0, 181, 470, 66.7)],
    "bankruptcy_coverage": [(7, 6, 5)],
    "bankruptcy_by_regime": [
        ("Lei 11.101/2005", 4, 4.3, 2, 1, 10),
        ("Lei 7.661/1945 (antiga)", 1, 50.0, 50, 50, 50),
    ],
    "unit_type_contrast": [
        (None, 1, 1, 100.0, None, None, None, None, 1, -20, -20, -20.0),
        (False, 5, 2, 40.0, 30, 30, 180, 105.0, 3, 100, 500, 200.7),
        (True, 2, 2, 100.0, 15, 15, 30, 22.5, 2, 195, 211, 203.0),
    ],
    "unit_type_effect_size": [
        ("duracao_total", 6, 0.333, 0.167),
        ("processamento", 4, 0.875, 0.375),
    ],
    "unit_type_significance": [
        ("duracao_total", 2, 3, -0.577, False),
        ("processamento", 2, 2, 1.225, False),
    ],
    "duration_by_outcome": [
        ("decretao_falencia", 3, 100, 181),
        ("extincao", 1, 500, None),
        ("homologacao_plano", 1, 195, 180),
    ],
    "conversion_rates": [(8, 5, 4, 50.0, 40.0, 2, 73.3, 50.0)],
    "conversion_incidence_curve": [
        (128, 60, 3, 1, pytest.approx(1 / 3, abs=1e-4)),
        (129, 2, 7, 1, pytest.approx(1 / 7, abs=1e-4)),
        (129, 100, 6, 1, pytest.approx(2 / 7, abs=1e-4)),
        (129, 211, 5, 1, pytest.approx(3 / 7, abs=1e-4)),
    ],
    "out_of_court_board": [(4, 1, 1, 1, 2, 25.0, 25.0, 50.0, -2)],
    "out_of_court_by_outcome": [
        ("ativo", 1, None, 0.0, 0),
        ("decretao_falencia", 1, 60, 0.0, 0),
        ("encerramento", 1, 80, 0.0, 0),
        ("homologacao_plano", 1, 40, 1.0, 1),
    ],
    "out_of_court_coherence": [(4, 2)],
    "incident_incidence": [(8, 2, 1, 7, 0.88, 0, 3, 37.5, 3)],
    "incident_contrast": [
        ("com incidente", 3, 3, 30, 3, 211),
        ("sem incidente", 5, 2, -10, 3, 2),
    ],
    "unit_incident_load": [
        ("TJAA", None, 1, 0, 0, 0.0, 1, -10, 1, -20),
        ("TJAA", 1, 5, 2, 1, 0.2, 2, 30, 3, 100),
        ("TJAA", 2, 2, 0, 3, 1.5, 2, 15, 2, 195),
    ],
    "relief_incidence": [(8, 2, 25.0, 1, -4, 0)],
    "relief_case_precedence": [(3, 3, 2)],
    "relief_grant_rate": [
        ("na recuperacao", 8, 2, 1, 1, 50.0),
        ("processo antecedente", 1, 1, 1, 0, 100.0),
        ("processo autonomo", 2, 1, 0, 1, 0.0),
    ],
    "appeal_window_attribution": [(8, 5, 3, 3, 3, 1, 1)],
    "appeal_key_diagnostic": [(3, 2, 3, 1, 1)],
    "appeal_incidence": [(False, 3, 1, 33.3, 1), (True, 5, 2, 40.0, 2)],
    "dormant_open_cases": [("TJAA", 13, 8, 12, 92.3, 2435)],
    "recapture_audit": [("TJAA", 2, 1, 1, 0, 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    cases, movements = [], []
    for serial, (case_class, root, overrides, history) in enumerate(CASES):
        cases.append(make_case(make_case_number(serial, root), case_class, **overrides))
        movements += [
            make_movement(make_case_number(serial, root), day_offset, **fields)
            for day_offset, fields in history
        ]
    documents = [
        make_document("a", movimentos=[{}]),
        make_document("a", grau="G2"),
        make_document("b"),
    ]
    tables = {
        "court_cases": cases,
        "case_movements": movements * 2,
        "case_captures": list(map(capture, documents)),
    }
    data_dir = append_input_tables(tmp_path_factory.mktemp("figures"), **tables)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: tuples(job(spark, data_dir)), JOBS[name])
            for name in EXPECTED_FIGURES
        }


@pytest.mark.parametrize("name", EXPECTED_FIGURES)
def test_job_output_matches_expected_figures(name, results):
    assert results[name].result() == EXPECTED_FIGURES[name]
