"""Table definitions for the silver layer."""

from caseflow.plans.bronze.load import CAPTURES, CAPTURE_COMMENTS
from caseflow.sources.schemas import CODED_NAME, MOVEMENT
from caseflow.storage.warehouse import TableSpec

COMMENTS = {
    **CAPTURE_COMMENTS,
    "reason": "Why the capture can't become a case: null_payload, not_json_object or no_case_number.",
    "numero_processo": "Case number as text, normally 20 digits.",
    "tribunal_sigla": "Code of the court, in upper case.",
    "grau_jurisdicao": "Level of jurisdiction: G1 for first instance, G2 for appeal.",
    "classe_codigo": "National code of the case class, such as 129 for a recovery.",
    "classe_nome": "Name of the case class as the court wrote it.",
    "sistema_processual": "Software in which the court keeps the case.",
    "formato_processo": "Whether the case file is digital or on paper.",
    "data_ajuizamento": "Day of filing; null if missing or unreadable.",
    "orgao_julgador_codigo": "Code of the court unit, meaningful only within its court.",
    "orgao_julgador_nome": "Name of the court unit as the court wrote it.",
    "municipio_ibge_codigo": "Statistical code of the municipality where the unit sits.",
    "assuntos": "Subjects of the case, as sent.",
    "movimentos": "Movement history of the case, as sent.",
    "qtd_assuntos": "Number of entries in the subject list.",
    "qtd_movimentos": "Number of entries in the movement history.",
    "escopo_lei_atual": "Whether the case was filed under the current law; null without a filing date.",
    "regime_legal": "Name of the governing law; undated cases count under the former one.",
    "qtd_processos": "Number of distinct cases.",
    "assunto_codigo": "National code of the subject; null for cases without one.",
    "assunto_nome": "Name of the subject as the court wrote it.",
    "classe_codigo_mov": "Class of the case as sent with the movement.",
    "movimento_codigo": "National code of the kind of movement, if sent.",
    "movimento_nome": "Wording of the movement.",
    "precisao_data": "Precision of the date text: dia_hora, dia, mes, ano or invalida.",
    "data_movimento": "Day of the movement; null unless the text starts with a real ISO date.",
    "precisao_suficiente": "Whether the date text is long enough to name a day.",
    "sem_codigo": "Whether the movement came without a code.",
    "complementos_txt": "The movement's complements, flattened into searchable text.",
    "qtd_ocorrencias": "How many equal movements this row stands for.",
    "categoria_evento": "Legal event that the first matching rule assigns.",
    "regra_aplicada": "Id of the first matching rule.",
    "ultima_regra": "Id of the last matching rule.",
    "qtd_regras": "Number of matching rules.",
    "regra_id": "Id of the classification rule.",
    "descricao": "What the rule is meant to find.",
    "condicao_sql": "The SQL condition that the rule applies to a cleaned movement.",
    "metrica": "Name of the quality metric.",
    "valor": "Value measured in this run.",
    "esperado": "Frozen baseline value, if there is one.",
    "executado_em": "When the run started.",
}


def _table(name: str, comment: str, **columns: str) -> TableSpec:
    return TableSpec(name, comment, columns, COMMENTS)


FLAT_CASE_COLUMNS = {
    "numero_processo": "string",
    "tribunal_origem": "string",
    "grau_jurisdicao": "string",
    "classe_codigo": "int",
    "classe_nome": "string",
    "sistema_processual": "string",
    "formato_processo": "string",
    "data_ajuizamento": "date",
    "orgao_julgador_codigo": "int",
    "orgao_julgador_nome": "string",
    "municipio_ibge_codigo": "bigint",
    "qtd_assuntos": "int",
    "qtd_movimentos": "int",
    "escopo_lei_atual": "boolean",
    "regime_legal": "string",
}

QUARANTINE = _table(
    "silver_quarentena",
    "Captures that can't become a case.",
    **CAPTURES.columns,
    reason="string",
)
CASES = _table(
    "silver_processos",
    "The latest state of each case.",
    **FLAT_CASE_COLUMNS,
    assuntos=f"array<{CODED_NAME}>",
    movimentos=f"array<{MOVEMENT}>",
)
CASE_DIMENSION = _table(
    "silver_dim_processo",
    "Where and how each case is kept.",
    numero_processo="string",
    tribunal_origem="string",
    grau_jurisdicao="string",
    sistema_processual="string",
    formato_processo="string",
)
UNIT_VARIANTS = _table(
    "silver_dim_orgao_julgador",
    "Every spelling and seat of every court unit.",
    orgao_julgador_codigo="bigint",
    orgao_julgador_nome="string",
    tribunal_sigla="string",
    municipio_ibge_codigo="bigint",
    qtd_processos="bigint",
)
SUBJECTS = _table(
    "silver_dim_assunto",
    "All subjects, with the number of their cases.",
    assunto_codigo="int",
    assunto_nome="string",
    qtd_processos="bigint",
)
CASE_SUBJECTS = _table(
    "silver_ponte_processo_assunto",
    "Which case has which subject.",
    numero_processo="string",
    assunto_codigo="int",
    assunto_nome="string",
)
MOVEMENTS = _table(
    "silver_fato_movimento",
    "Cleaned movements, with repeats collapsed.",
    numero_processo="string",
    tribunal_origem="string",
    classe_codigo_mov="int",
    movimento_codigo="int",
    movimento_nome="string",
    precisao_data="string",
    data_movimento="date",
    precisao_suficiente="boolean",
    sem_codigo="boolean",
    complementos_txt="string",
    qtd_ocorrencias="bigint",
)
RULES = _table(
    "silver_regras_marcacao",
    "The rules by which movements were classified.",
    regra_id="string",
    categoria_evento="string",
    descricao="string",
    condicao_sql="string",
)
CLASSIFIED_MOVEMENTS = _table(
    "silver_movimentos_classificados",
    "Cleaned movements with the verdict of the rules.",
    **MOVEMENTS.columns,
    categoria_evento="string",
    regra_aplicada="string",
    ultima_regra="string",
    qtd_regras="int",
)
MILESTONES = _table(
    "silver_marcos_processo",
    "Classified movements that are dated to the day.",
    numero_processo="string",
    classe_codigo_mov="bigint",
    categoria_evento="string",
    regra_aplicada="string",
    data_movimento="date",
    movimento_codigo="bigint",
    movimento_nome="string",
    complementos_txt="string",
)
QUALITY = _table(
    "silver_qa_execucao",
    "Row counts of the last run, next to their baselines.",
    metrica="string",
    valor="bigint",
    esperado="double",
    executado_em="timestamp",
)

ALL = (
    CASES,
    CASE_DIMENSION,
    UNIT_VARIANTS,
    SUBJECTS,
    CASE_SUBJECTS,
    MOVEMENTS,
    RULES,
    CLASSIFIED_MOVEMENTS,
    MILESTONES,
    QUALITY,
    QUARANTINE,
)
