"""Schemas of the input tables and the JSON documents they contain."""

CODED_NAME = "struct<codigo: int, nome: string>"
COMPLEMENT = "struct<codigo: string, nome: string, descricao: string>"
MOVEMENT = f"struct<codigo: int, nome: string, dataHora: string, complementosTabelados: array<{COMPLEMENT}>>"

# Makes the parser skip an object's fields. Used when objects only need to be counted.
PLACEHOLDER_STRUCT = "struct<_unread: int>"


def case_document_schema(movement_schema: str = MOVEMENT) -> str:
    """Return the schema of a case document. Movements dominate its size, so their schema can be narrowed."""
    fields = ", ".join(
        f"{name}: {data_type}"
        for name, data_type in document_fields(movement_schema).items()
    )
    return f"struct<{fields}>"


def document_fields(movement_schema: str = MOVEMENT) -> dict[str, str]:
    """Map each top-level field parsed from a case document to its data type."""
    return {
        "id": "string",
        "numeroProcesso": "string",
        "dataAjuizamento": "string",
        "grau": "string",
        "classe": CODED_NAME,
        "sistema": CODED_NAME,
        "formato": CODED_NAME,
        "orgaoJulgador": "struct<codigo: int, nome: string, codigoMunicipioIBGE: bigint>",
        **{
            name: f"array<{element_type}>"
            for name, element_type in document_array_fields(movement_schema).items()
        },
    }


def document_array_fields(movement_schema: str = MOVEMENT) -> dict[str, str]:
    """Map each array field of a case document to its element type."""
    return {"assuntos": CODED_NAME, "movimentos": movement_schema}


INPUT_TABLES = {
    "search_pages": """
        response_id bigint, run_id bigint, run_kind string, tribunal string, page_no int,
        attempt int, http_status int, fetched_at timestamp, body string""",
    "case_captures": "raw_payload string, tribunal_origem string, ingestion_timestamp timestamp",
    "court_cases": f"""
        numero_processo string, tribunal_origem string, grau_jurisdicao string, classe_codigo int,
        classe_nome string, sistema_processual string, formato_processo string, data_ajuizamento date,
        orgao_julgador_codigo bigint, orgao_julgador_nome string, municipio_ibge_codigo bigint,
        assuntos array<{CODED_NAME}>""",
    "case_movements": f"""
        numero_processo string, tribunal_origem string, classe_codigo_mov int, movimento_codigo int,
        movimento_nome string, data_hora_raw string, complementos array<{COMPLEMENT}>,
        ingestion_timestamp timestamp""",
    "appeal_rulings": """
        ruling_id bigint, numero_processo string, tribunal_origem string, movimento_codigo int,
        movimento_nome string, data_hora_raw string, ingestion_timestamp timestamp""",
    "court_registry": "tribunal string, nome string",
    "marking_rules": """
        ordem bigint, regra_id string, categoria_evento string, descricao string, condicao_sql string""",
    "qa_baselines": "metrica string, esperado double, fonte_esperado string",
    "column_notes": "note_id bigint, tabela string, coluna string, comentario string",
}
