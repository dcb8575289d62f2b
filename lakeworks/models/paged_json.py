"""The default document format: ``{"pages": [{"text": ..., "images": [{"ext": ..., "data": <base64>}]}]}``.

The format is a stand-in for PDF, and ``trailing_text`` for OCR. Each function returns a ``result_struct``. To use
a real parser or OCR engine instead, wrap it with ``fault_tolerant_model`` and the matching type below.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let
from lakeworks.functions.json_documents import json_list
from lakeworks.functions.parsing import parse_base64, parse_utf8
from lakeworks.models.batch import result_struct

PAGE_TEXTS_TYPE = "array<string>"
PAGE_IMAGES_TYPE = "array<array<struct<ext:string, data:binary>>>"


def _map_pages(
    content: Column, page_type: str, extract: Callable[[Column], Column]
) -> Column:
    pages = json_list(content, "pages", page_type)
    error = F.when(parse_utf8(content).isNull(), "not UTF-8").otherwise(
        "not a JSON object with a pages list"
    )
    return let(
        F.transform(pages, extract),
        lambda value: result_struct(value, F.when(value.isNull(), error)),
    )


def page_texts(content: Column) -> Column:
    """Extract the text of each page."""
    return _map_pages(content, "struct<text:string>", lambda page: page["text"])


def page_images(content: Column) -> Column:
    """Extract the images of each page. Images that fail to decode keep their position and have null ``data``."""

    def decode_image(image: Column) -> Column:
        return F.struct(
            image["ext"].alias("ext"), parse_base64(image["data"]).alias("data")
        )

    page_type = "struct<images:array<struct<ext:string, data:string>>>"
    return _map_pages(
        content, page_type, lambda page: F.transform(page["images"], decode_image)
    )


def trailing_text(image: Column) -> Column:
    """Extract the UTF-8 text after an image's first null byte, or an empty string if there is no null byte."""
    # Latin-1 maps bytes to characters one to one, so string positions equal byte positions.
    delimiter_pos = F.instr(F.decode(image, "ISO-8859-1"), "\0")
    text = let(
        delimiter_pos,
        lambda pos: F.when(pos > 0, parse_utf8(F.substr(image, pos + 1))).otherwise(""),
    )
    return let(
        text,
        lambda value: result_struct(
            value, F.when(value.isNull(), "the image's text is not UTF-8")
        ),
    )
