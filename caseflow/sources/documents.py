"""Fault-tolerant parsing of case document arrays, so that one malformed element doesn't null the whole array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.operators.json_objects import recover_object_array, parse_array_elements
from caseflow.sources.schemas import COMPLEMENT, MOVEMENT, document_array_fields


def repair_array_fields(
    document_column: str,
    json_column: str,
    corrupt_json_column: str,
    movement_schema: str,
    *path: str,
) -> dict[str, Column]:
    """Return the repaired array fields of ``document_column``, which was parsed from ``path`` in ``json_column``.

    A complements array that Spark failed to parse is indistinguishable from a missing one. Fully typed movements
    are therefore reparsed from ``corrupt_json_column``, which is null unless the JSON didn't match its schema.
    """
    array_fields = {
        name: recover_object_array(
            f"{document_column}.{name}", json_column, [*path, name], element_type
        )
        for name, element_type in document_array_fields(movement_schema).items()
    }
    if movement_schema == MOVEMENT:
        reparsed = parse_array_elements(
            corrupt_json_column,
            [*path, "movimentos"],
            MOVEMENT,
            complementosTabelados=COMPLEMENT,
        )
        array_fields["movimentos"] = F.coalesce(
            reparsed, f"{document_column}.movimentos"
        )
    return array_fields
