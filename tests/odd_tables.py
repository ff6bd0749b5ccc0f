"""Generators for small input tables with frequent nulls, ties, duplicates and boundary values.

Values are sampled from short lists so that they collide often. All data, including the malformed
JSON, is synthetic.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.builders import (
    DEFAULT_FILING_DATE,
    capture,
    make_case,
    make_case_number,
    parse_utc_timestamp,
    make_movement,
    make_response,
)

COURTS = ["TJAA", "TJAA", "TJBB", "TJÇÇ"]
CLASS_CODES = [129] * 8 + [
    128,
    128,
    108,
    108,
    111,
    111,
    114,
    38,
    202,
    202,
    202,
    12134,
    12084,
    7,
    None,
]
FILING_DATES = [
    DEFAULT_FILING_DATE + timedelta(days)
    for days in (0, 0, 0, 0, 0, 0, 1, 15, 105, 106, 270)
] + [
    None,
    date(1900, 1, 1),
    date(1995, 1, 1),
    date(2005, 6, 8),
    date(2005, 6, 9),
    date(2027, 12, 31),
    date(2028, 1, 1),
]
UNIT_NAMES = [
    None,
    "",
    "Vara EMPRESARIAL",
    "Vara de Falências",
    "Vara de Falencias",
    " vara  de falências ",
] + [f"{number}ª Vara Cível" for number in range(1, 6)]
MOVEMENT_CODES = [
    1,
    1,
    1,
    2,
    2,
    3,
    None,
    None,
    22,
    22,
    202,
    456,
    11010,
    11010,
    11010,
    12444,
    237,
    239,
]
MOVEMENT_NAMES = ["Juntada"] * 14 + [
    None,
    "",
    "Juntada nº 12",
    "HOMOLOGAÇÃO\ndo Plano",
    "Plano de pagamento homologado",
    "Plano enviado para homologação",
    "Arquivamento",
    " Encerrada a fase ",
    "Deferido o PROCESSAMENTO com tutela concedida",
    "Liminar não concedida",
    "Liminar concedida",
    "Gratuidade NÃO concedida",
    "Gratuidade não concedida",
    "Juízo indefere",
    "Tutéla",
    "x" * 5000 + " arquivamento",
]
DAY_OFFSETS = [
    -400,
    -1,
    0,
    0,
    6,
    7,
    14,
    15,
    16,
    30,
    90,
    179,
    180,
    181,
    195,
    196,
    365,
    366,
    900,
    2000,
    20000,
]
EDGE_CASE_DATES = [
    None,
    "",
    "2020",
    "2020-03",
    "2020-02-30",
    "20200301",
    "20200301101010",
    "01/03/2020",
    " 2020-03-01",
] + [
    "2020-3-1 10:00",
    "2020-03-1T10",
    "2020-03   ",
    "+2020-3-01",
    "12020-03-1",
    "2020-03-01",
    "2020-03-01T23:30:00-03:00",
]
FILING_DATE_STRINGS = [
    *EDGE_CASE_DATES,
    "20200301256161",
    "1994-12-31",
    "1995-01-01",
    "2005-06-09",
    20200301,
] + [str(DEFAULT_FILING_DATE)] * 12
COMPLEMENTS = [None] * 10 + [
    [],
    [None],
    [{"nome": "Concedida"}],
    [{"nome": "HOMOLOGADO", "descricao": None}, None, {"descricao": "o plano"}],
    [
        {"codigo": str(index), "nome": f"n{index}", "descricao": "d"}
        for index in range(7)
    ],
    [{"nome": "a: b | c", "descricao": "d"}],
    [{"nome": "a", "descricao": "b"}, {"nome": "c", "descricao": "d"}],
]
SUBJECTS = [
    None,
    [],
    [None],
    [{"codigo": 4997, "nome": "a"}] * 2,
    [{"codigo": 4998}, None, {"codigo": 4992}],
    [{}],
]
LOAD_TIMES = [
    "2025-12-31T23:59:59",
    "2026-01-01",
    "2026-03-31T23:00",
    "2026-05-01",
    "2026-06-01",
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "7",
    '"text"',
    '[{"numeroProcesso": "1"}]',
    '{"numeroProcesso": "1"',
]
NON_OBJECT_PAYLOADS += [
    '{"numeroProcesso": "1"} x',
    '{"numeroProcesso": "1"},{}',
    "{'numeroProcesso': '1'}",
]
NON_OBJECT_PAYLOADS += [
    '{"numeroProcesso":"1"}],"x":[',
    '{"numeroProcesso":"2"}],"movimentos":[{"codigo":1}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    case_numbers = [
        make_case_number(serial, rng.randrange(25), rng.randrange(2))
        for serial in range(300)
    ]
    case_numbers += ["123", "0000001", "0000001-99.2020.8.26.0001"]
    return {
        "court_cases": [
            _generate_case(rng, case_number) for case_number in case_numbers
        ],
        "case_movements": _with_duplicates(
            rng, [_movement(rng, [*case_numbers, "unknown"]) for _ in range(2500)]
        ),
        "case_captures": _with_duplicates(
            rng, [_generate_capture(rng) for _ in range(300)]
        ),
        "search_pages": _with_duplicates(rng, _generate_responses(rng)),
        "appeal_rulings": _with_duplicates(
            rng, [_movement(rng, case_numbers) for _ in range(1000)]
        ),
        "court_registry": [
            {"tribunal": "tjaa"},
            {"tribunal": "TJAA"},
            {"tribunal": "tjzz", "nome": "Never fetched"},
        ],
        "qa_baselines": [
            {
                "metrica": "rj_convolucoes",
                "esperado": 1.005,
                "fonte_esperado": "a guess",
            },
            {"metrica": "processos_distintos", "esperado": 3.0},
            {"metrica": "re_encerradas_tpu22"},
            {"metrica": "retired", "esperado": 1.0},
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_case(rng: Random, case_number: str) -> dict:
    return make_case(
        case_number,
        rng.choice(CLASS_CODES),
        rng.choice(FILING_DATES),
        tribunal_origem=rng.choice(COURTS),
        classe_nome=rng.choice([None, "Pedido", "pedido", "Ação"]),
        orgao_julgador_codigo=rng.choice([None, 2**40, *range(20)]),
        orgao_julgador_nome=rng.choice(UNIT_NAMES),
        municipio_ibge_codigo=rng.choice([None, 10, 20]),
        assuntos=rng.choice(SUBJECTS),
    )


def _movement(rng: Random, case_numbers: list[str]) -> dict:
    row = make_movement(
        case_numbers[0] if rng.random() < 1 / 3 else rng.choice(case_numbers),
        rng.choice(DAY_OFFSETS),
        rng.choice(MOVEMENT_CODES),
        rng.choice(MOVEMENT_NAMES),
        tribunal_origem=rng.choice(COURTS),
        classe_codigo_mov=rng.choice(CLASS_CODES),
        complementos=rng.choice(COMPLEMENTS),
        ingestion_timestamp=parse_utc_timestamp(rng.choice(LOAD_TIMES)),
    )
    return (
        row | {"data_hora_raw": rng.choice(EDGE_CASE_DATES)}
        if rng.random() < 0.15
        else row
    )


def _generate_document(rng: Random) -> dict:
    def fuzz_code(value):
        return rng.choice([value] * 8 + [str(value), 2**40])

    movements = [
        {
            "codigo": fuzz_code(row["movimento_codigo"]),
            "nome": row["movimento_nome"],
            "dataHora": row["data_hora_raw"],
            "complementosTabelados": row["complementos"],
        }
        for row in (_movement(rng, [""]) for _ in range(rng.randrange(8)))
    ]
    case_numbers = [make_case_number(serial, serial % 9) for serial in range(60)]
    fields = {
        "id": rng.choice([None, "a", "b", "é", 5]),
        "numeroProcesso": rng.choice(
            [None, "", " ", 123, *case_numbers, *["0" * 20] * 20]
        ),
        "@timestamp": rng.choice([None, "2026-01-01", "2026-01-02", "Z"]),
        "grau": rng.choice([None, "G1", "G1", "G2"]),
        "dataAjuizamento": rng.choice(FILING_DATE_STRINGS),
        "classe": rng.choice(
            [None, "text"]
            + [{"codigo": fuzz_code(rng.choice(CLASS_CODES)), "nome": "Ação"}] * 8
        ),
        "sistema": rng.choice([None, {"nome": "Tramix"}, {"codigo": "x", "nome": 3}]),
        "orgaoJulgador": {
            "codigo": fuzz_code(rng.randrange(5)),
            "nome": rng.choice(UNIT_NAMES),
        },
        "assuntos": rng.choice(SUBJECTS),
        "movimentos": rng.choice(
            [None, [*movements, None], [7, *movements]] + [movements] * 8
        ),
    }
    return dict(
        rng.sample(list(fields.items()), len(fields) - rng.choice([0, 0, 1, 2]))
    )


def _generate_capture(rng: Random) -> dict:
    payload = (
        rng.choice([*NON_OBJECT_PAYLOADS, "{}"])
        if rng.random() < 0.15
        else _generate_document(rng)
    )
    return capture(
        payload, rng.choice([None, *LOAD_TIMES]), rng.choice([None, *COURTS])
    )


def _generate_responses(rng: Random) -> list[dict]:
    requests = [
        (
            run_id,
            page_no,
            {"run_kind": run_kind, "tribunal": court.lower(), "attempt": attempt},
        )
        for run_id in range(40)
        for run_kind, court in [
            (rng.choice(["full", "full", "complement"]), rng.choice(COURTS))
        ]
        for page_no in range(1, rng.randint(2, 5))
        for attempt in range(1, rng.choice([1, 2, 2, 2, 3, 4]))
    ]
    rng.shuffle(requests)
    return [
        make_response(
            response_id,
            run_id,
            page_no,
            _generate_response_body(rng),
            http_status=rng.choice([200] * 8 + [429, None]),
            **columns,
        )
        for response_id, (run_id, page_no, columns) in enumerate(requests)
    ]


def _generate_response_body(rng: Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(
            NON_OBJECT_PAYLOADS
            + ["{}", '{"hits": {}}', '{"hits": null}', '{"hits": {"hits": []}}'] * 3
        )
    sort_keys = [[1700000000000, "a"], [2, "b"], [3], ["4", "c"], [1.5, "d"], [], None]
    malformed_hits = [
        None,
        7,
        {},
        {"_source": None},
        {"_source": [1]},
        {"_source": '{"id":"quoted"}'},
    ]
    hits = [
        (
            rng.choice(malformed_hits)
            if rng.random() < 0.15
            else {"_source": _generate_document(rng), "sort": rng.choice(sort_keys)}
        )
        for _ in range(rng.randint(1, 4))
    ]
    return json.dumps(
        {"took": 1, "hits": {"hits": hits}},
        ensure_ascii=False,
        indent=rng.choice([None, 1]),
    )
