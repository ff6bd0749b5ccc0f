"""Table schemas and column comments for the gold layer."""

from caseflow.plans.silver import tables as silver
from caseflow.storage.warehouse import TableSpec

LOAD_TIME = "data_carga_gold"

_GRANT_COMMENT = "Day on which processing was granted, from the most reliable evidence."
_DAYS_TO_GRANT_COMMENT = (
    "Days from filing to the grant; negative if the grant is dated earlier."
)
_APPROVAL_COMMENT = "Day of the first recorded plan approval."
_DECREE_COMMENT = "Day of the first bankruptcy decree."
_DAYS_TO_DECREE_COMMENT = "Days from filing to the bankruptcy decree; may be negative."
_CLOSING_COMMENT = "Day of the first closing unless it precedes the filing, else of the first discharge since filing."
_DAYS_TO_END_COMMENT = "Days from filing to the end event; may be negative."

COMMENTS = {
    **silver.COMMENTS,
    "sk_tempo": "Calendar key: a day as the number yyyymmdd. In the fact, the day of filing.",
    "data": "The calendar day.",
    "ano": "Year.",
    "trimestre": "Quarter of the year, 1 to 4.",
    "mes": "Month of the year, 1 to 12.",
    "dia": "Day of the month.",
    "ano_mes": "Year and month as yyyy-MM.",
    "semestre": "Half of the year, 1 or 2.",
    "sk_classe": "Key of the class dimension.",
    "sk_orgao_julgador": "Key of the court unit dimension.",
    "sk_processo": "Key of the case dimension.",
    "sk_tempo_ajuizamento": "Calendar key of the filing; null outside the calendar.",
    "orgao_julgador_nome": "The name that most cases of the unit use.",
    "qtd_variantes_nome": "Number of different names under which the unit appears.",
    "eh_especializada": "Whether the unit's name marks it as a business or insolvency court.",
    "cenario_desfecho": "Outcome: homologacao_plano, decretao_falencia, extincao, encerramento or ativo.",
    "ind_deferido": "1 if the grant of processing could be dated, else 0.",
    "ind_falencia": "1 if a bankruptcy was decreed, else 0.",
    "ind_processo_encerrado": "1 if the case has an end event, else 0.",
    "data_inicio_processo": "Day of filing.",
    "data_deferimento_rj": _GRANT_COMMENT,
    "data_processamento_efetivo": _GRANT_COMMENT,
    "fonte_deferimento": "Evidence that dated the grant: its wording, its code or a routine order.",
    "data_fim_stay": "End of protection: the earlier of plan approval and bankruptcy decree.",
    "data_homologacao_prj": _APPROVAL_COMMENT,
    "data_homologacao_plano": _APPROVAL_COMMENT,
    "data_decretacao_falencia": _DECREE_COMMENT,
    "data_decretao_falencia": _DECREE_COMMENT,
    "data_sentenca_acordao": "Reserved for the day of final judgment, which no rule identifies; always null.",
    "data_encerramento_processo": _CLOSING_COMMENT,
    "data_encerramento": _CLOSING_COMMENT,
    "data_primeira_tutela": "Day of the first ruling on urgent relief.",
    "evento_fim": "Day of the event that decides the outcome, chosen by priority and not by date.",
    "dias_ate_deferimento_rj": _DAYS_TO_GRANT_COMMENT,
    "dias_distribuicao_processamento": _DAYS_TO_GRANT_COMMENT,
    "dias_stay_period": "Days from the grant to the end of protection; null if their order is reversed.",
    "dias_stay_limite_superior": "Upper bound of the protection: days from the grant to the end event.",
    "dias_ate_falencia": _DAYS_TO_DECREE_COMMENT,
    "dias_ate_convolucao": _DAYS_TO_DECREE_COMMENT,
    "dias_duracao_falencia": "Days from the bankruptcy decree to closing, or else to extinction.",
    "dias_tramitacao_total": _DAYS_TO_END_COMMENT,
    "dias_duracao_processo_total": _DAYS_TO_END_COMMENT,
    "ind_stay_period_excedido_180d": "1 if the measured protection exceeds 180 days, else 0.",
    "raiz": "Characters 1-7 of the case number, shared with the main case.",
    "origem": "Characters 17-20 of the case number, shared with the main case.",
    "tutela_antes_processamento": "Whether urgent relief came no later than the grant; null unless both exist.",
    "qtd_habilitacoes": "Dated claims that share the root and origin of the case number.",
    "qtd_impugnacoes": "Dated objections that share the root and origin of the case number.",
    "fonte_esperado": "Where the baseline value came from.",
    "desvio": "Measured value minus baseline value.",
    "table_name": "Name of the table.",
    "column_name": "Name of the column.",
    "data_type": "SQL type of the column.",
    "comment": "What the column holds.",
    LOAD_TIME: "When the run that wrote the row started.",
}


def _table(
    name: str, description: str, /, sorted_by: tuple[str, ...] = (), **columns: str
) -> TableSpec:
    return TableSpec(name, description, columns, COMMENTS, sorted_by)


CALENDAR = _table(
    "dim_tempo",
    "Calendar, one row per day.",
    sk_tempo="int",
    data="date",
    ano="int",
    trimestre="int",
    mes="int",
    dia="int",
    ano_mes="string",
    semestre="int",
)
CLASSES = _table(
    "dim_classe_processual",
    "Case classes, one row per code and name.",
    sk_classe="int",
    classe_codigo="bigint",
    classe_nome="string",
)
UNITS = _table(
    "dim_orgao_julgador",
    "Court units, one row per code and court.",
    sk_orgao_julgador="int",
    orgao_julgador_codigo="bigint",
    orgao_julgador_nome="string",
    tribunal_sigla="string",
    municipio_ibge_codigo="bigint",
    qtd_variantes_nome="int",
    eh_especializada="boolean",
)
CASES = _table(
    "dim_processo",
    "Cases, with their keys into the other dimensions.",
    sk_processo="bigint",
    numero_processo="string",
    tribunal_sigla="string",
    grau_jurisdicao="string",
    classe_codigo="bigint",
    classe_nome="string",
    data_ajuizamento="date",
    regime_legal="string",
    escopo_lei_atual="boolean",
    sk_classe="int",
    sk_orgao_julgador="int",
    sk_tempo_ajuizamento="int",
)
LIFECYCLE = _table(
    "fato_tramitacao",
    "Milestones, outcome and durations, one row per case.",
    sk_processo="bigint",
    sk_classe="int",
    sk_orgao_julgador="int",
    sk_tempo="int",
    numero_processo="string",
    tribunal_sigla="string",
    classe_codigo="bigint",
    classe_nome="string",
    cenario_desfecho="string",
    ind_deferido="int",
    ind_falencia="int",
    ind_processo_encerrado="int",
    data_inicio_processo="date",
    data_deferimento_rj="date",
    fonte_deferimento="string",
    data_fim_stay="date",
    data_homologacao_prj="date",
    data_decretacao_falencia="date",
    data_sentenca_acordao="date",
    data_encerramento_processo="date",
    data_primeira_tutela="date",
    evento_fim="date",
    dias_ate_deferimento_rj="int",
    dias_stay_period="int",
    dias_stay_limite_superior="int",
    dias_ate_falencia="int",
    dias_duracao_falencia="int",
    dias_tramitacao_total="int",
    ind_stay_period_excedido_180d="int",
    data_carga_gold="timestamp",
)
INCIDENTS = _table(
    "fato_incidentes",
    "Creditor claims and objections, one row each.",
    numero_processo="string",
    raiz="string",
    origem="string",
    classe_codigo="bigint",
    classe_nome="string",
    tribunal_origem="string",
    data_ajuizamento="date",
    data_carga_gold="timestamp",
)
MART = _table(
    "gold_base_analitica",
    "Everything the research questions need, one row per case.",
    sorted_by=("classe_codigo",),
    numero_processo="string",
    classe_codigo="bigint",
    classe_nome="string",
    escopo_lei_atual="boolean",
    eh_especializada="boolean",
    data_ajuizamento="date",
    data_processamento_efetivo="date",
    fonte_deferimento="string",
    dias_distribuicao_processamento="int",
    data_fim_stay="date",
    cenario_desfecho="string",
    dias_stay_period="int",
    dias_stay_limite_superior="int",
    ind_stay_period_excedido_180d="int",
    data_homologacao_plano="date",
    data_decretao_falencia="date",
    dias_ate_convolucao="int",
    data_encerramento="date",
    dias_duracao_falencia="int",
    data_primeira_tutela="date",
    tutela_antes_processamento="boolean",
    qtd_habilitacoes="bigint",
    qtd_impugnacoes="bigint",
    dias_duracao_processo_total="int",
)
QUALITY = _table(
    "gold_qa_execucao",
    "Key figures of the last run, next to their baselines.",
    metrica="string",
    valor="double",
    esperado="double",
    fonte_esperado="string",
    desvio="double",
    executado_em="timestamp",
)
DICTIONARY = _table(
    "gold_data_dictionary",
    "The columns of the other tables of this layer, read from the catalog.",
    table_name="string",
    column_name="string",
    data_type="string",
    comment="string",
)

DOCUMENTED = (CALENDAR, CLASSES, UNITS, CASES, LIFECYCLE, INCIDENTS, MART, QUALITY)
ALL = (*DOCUMENTED, DICTIONARY)
