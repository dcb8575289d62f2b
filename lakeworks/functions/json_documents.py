"""A strict parser for JSON documents of any size.

Spark's built-in JSON functions return null for strings over 20 million characters, ignore text after the first value,
reformat numbers and handle duplicate keys according to session config. This parser runs on Arrow batches instead.
"""

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from lakeworks.functions.pieces import split_batches, batched_udf


class RawJsonNumber(str):
    """A JSON number that preserves its source text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _serialize(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_serialize(key)}:{_serialize(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def json_text(value: object) -> bytes | None:
    """Encode a value as UTF-8, serializing non-strings to JSON first. Unpaired surrogates become question marks."""
    if value is None:
        return None
    return (value if isinstance(value, str) else _serialize(value)).encode(
        errors="replace"
    )


def _make_converter(data_type: DataType) -> Callable[[object], object]:
    if isinstance(data_type, ArrayType):
        convert_element = _make_converter(data_type.elementType)
        return lambda value: (
            list(map(convert_element, value)) if isinstance(value, list) else None
        )
    if isinstance(data_type, StructType):
        converters = [
            (field.name, _make_converter(field.dataType)) for field in data_type
        ]
        return lambda value: (
            tuple(fn(value.get(name)) for name, fn in converters)
            if isinstance(value, dict)
            else None
        )
    return json_text


def json_list(
    document: Column,
    field: str,
    entry_type: str,
    convert: Callable | None = None,
    share_worker: bool = False,
) -> Column:
    """Extract the array in a top-level JSON field. Return null if there is no such array or the document is malformed.

    ``entry_type`` must consist of structs, arrays and strings, unless ``convert`` is given to map each parsed entry
    to that type. An entry that does not match the schema becomes null without affecting the others. For duplicate
    keys, the last value is used.

    By default, documents are parsed in small batches and results are streamed back, which requires one Python worker
    per UDF. With ``share_worker``, UDFs in the same projection share a worker, and their results are buffered as
    Arrow arrays until the input batch is complete.
    """
    list_type = ArrayType(DataType.fromDDL(entry_type))
    arrow_type, convert = to_arrow_type(list_type), convert or _make_converter(
        list_type.elementType
    )

    def read(documents: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=_reject_constant,
        )

        def parse_entries(text: bytes | None) -> list | None:
            try:
                parsed = decoder.decode(text.decode()) if text else None
                entries = parsed.get(field) if isinstance(parsed, dict) else None
                return (
                    list(map(convert, entries)) if isinstance(entries, list) else None
                )
            except (ValueError, RecursionError):
                return None

        return pa.array(map(parse_entries, documents.to_pylist()), arrow_type)

    def read_batch(documents: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(read, split_batches([documents])), arrow_type
        ).combine_chunks()

    reader_udf = (
        F.arrow_udf(read_batch, list_type)
        if share_worker
        else batched_udf(read, list_type)
    )
    return reader_udf(document.cast("binary"))
