"""Builders for input table rows with sensible defaults. All cases, courts and texts are synthetic."""

import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.sources.inputs import input_path
from caseflow.sources.schemas import INPUT_TABLES

DEFAULT_FILING_DATE = date(2020, 1, 1)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def date_after_filing(days: int) -> date:
    return DEFAULT_FILING_DATE + timedelta(days)


def make_case_number(serial: int, root: int | None = None, origin: int = 1) -> str:
    return f"{serial if root is None else root:07d}{serial:09d}{origin:04d}"


def make_case(
    case_number: str,
    case_class: int | None = 129,
    filed: date | None = DEFAULT_FILING_DATE,
    **columns,
) -> dict:
    defaults = {
        "tribunal_origem": "TJAA",
        "orgao_julgador_codigo": 1,
        "orgao_julgador_nome": "1ª Vara Cível",
    }
    return (
        {
            "numero_processo": case_number,
            "classe_codigo": case_class,
            "data_ajuizamento": filed,
        }
        | defaults
        | columns
    )


def make_movement(
    case_number: str,
    day: int,
    code: int | None = 1,
    name: str | None = "Juntada",
    **columns,
) -> dict:
    """Build a movement dated ``day`` days after the default filing date."""
    return {
        "numero_processo": case_number,
        "tribunal_origem": "TJAA",
        "classe_codigo_mov": 129,
        "movimento_codigo": code,
        "movimento_nome": name,
        "data_hora_raw": f"{date_after_filing(day)}T10:00:00",
        "ingestion_timestamp": parse_utc_timestamp("2025-01-01"),
    } | columns


def make_document(case_number: str | None, **fields) -> dict:
    return {
        "id": f"doc-{case_number}",
        "numeroProcesso": case_number,
        "grau": "G1",
        "dataAjuizamento": str(DEFAULT_FILING_DATE),
    } | fields


def capture(
    payload: dict | str | None,
    loaded: str | None = "2026-01-01",
    court: str | None = "TJAA",
) -> dict:
    return {
        "raw_payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "tribunal_origem": court,
        "ingestion_timestamp": loaded and parse_utc_timestamp(loaded),
    }


def make_search_page(*documents: dict) -> str:
    hits = [
        {"_source": source, "sort": [position, source["id"]]}
        for position, source in enumerate(documents, 1)
    ]
    return json.dumps({"hits": {"hits": hits}})


def make_response(
    response_id: int, run_id: int, page_no: int, body: str | None, **columns
) -> dict:
    return {
        "response_id": response_id,
        "run_id": run_id,
        "run_kind": "full",
        "tribunal": "tjaa",
        "page_no": page_no,
        "attempt": 1,
        "http_status": 200,
        "fetched_at": parse_utc_timestamp("2026-01-01")
        + timedelta(minutes=response_id),
        "body": body,
    } | columns


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_create_arrow_table(schema, rows))


def append_input_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given input table and create any other missing tables as empty."""
    for table in INPUT_TABLES:
        path = Path(input_path(str(data_dir), table))
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _create_arrow_table(table, tables.get(table, [])),
                path / f"{uuid4().hex}.parquet",
            )
    return str(data_dir)


def _create_arrow_table(schema: str, rows: Sequence[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
