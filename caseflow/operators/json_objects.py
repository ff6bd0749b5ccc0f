"""JSON parsing with strict syntax validation and lenient field types."""

from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.frames import compute_once

CORRUPT_RECORD_COLUMN = "_unfit_text"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def with_json_object(
    df: DataFrame, name: str, json_col: Column | str, data_type: str
) -> DataFrame:
    """Add ``json_col`` parsed as a struct or map, or null unless it is exactly one well-formed JSON object.

    A field of the wrong type becomes null without affecting the other fields.

    On its own, ``from_json`` ignores trailing content and reports syntax errors and type mismatches in
    the same way. The input is therefore parsed as the only element of an array, inside an envelope that
    is valid only if the input is complete and has no trailing content. The envelope's keys are derived
    from a hash of the input, so the input can't close the array and inject the rest of the envelope.
    The few records that don't match the schema are parsed again to validate syntax only.
    """
    key = F.hex(F.xxhash64(json_col))
    prefix = (F.lit('{"lists":{"'), key, F.lit('":['))
    suffix = (F.lit('],"/'), key, F.lit('":[]},"seal":true}'))
    envelope = F.concat(*prefix, json_col, *suffix)
    envelope_schema = f"lists map<string, array<{data_type}>>, seal boolean, {CORRUPT_RECORD_COLUMN} string"
    values = F.get(F.map_values(f"{name}.lists"), 0)
    keys_match = F.map_keys(f"{name}.lists") == F.array(key, F.concat(F.lit("/"), key))
    syntax_ok = (
        F.isnull(f"{name}.{CORRUPT_RECORD_COLUMN}")
        | F.from_json(envelope, "seal boolean", STRICT_JSON_OPTIONS)["seal"]
    )
    well_formed = F.col(f"{name}.seal") & keys_match & (F.size(values) == 1) & syntax_ok
    parsed = df.withColumn(
        name, F.from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS)
    )
    return compute_once(parsed, name, F.when(well_formed, values[0]))


def recover_object_array(
    parsed: Column | str, json_col: Column | str, path: Sequence[str], element_type: str
) -> Column:
    """Return a parsed array of objects, with null in place of any non-object element.

    Spark nulls out the entire array if it contains such an element. When ``parsed`` is null, the
    array at ``path`` in ``json_col`` is therefore parsed again, one element at a time.
    """
    return F.coalesce(parsed, parse_array_elements(json_col, path, element_type))


def parse_array_elements(
    json_col: Column | str, path: Sequence[str], element_type: str, **nested_arrays: str
) -> Column:
    """Parse the JSON array at ``path`` element by element, doing the same for the fields in ``nested_arrays``."""

    def parse_element(element_json: Column) -> Column:
        element = F.from_json(element_json, element_type)
        for field, nested_type in nested_arrays.items():
            element = element.withField(
                field, parse_array_elements(element_json, [field], nested_type)
            )
        return element

    return F.transform(extract_array_elements(json_col, path), parse_element)


def extract_array_elements(json_col: Column | str, path: Sequence[str]) -> Column:
    """Extract the elements of the JSON array at ``path`` as strings."""
    schema = "array<string>"
    for field in reversed(path):
        schema = f"struct<{field}: {schema}>"
    return reduce(getitem, path, F.from_json(json_col, schema))
