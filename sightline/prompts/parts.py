"""Multimodal prompts: ordered arrays of parts, each holding text or a file's URL and MIME type."""

from pyspark.sql import Column
from pyspark.sql.functions import array, flatten, lit, struct, transform

from sightline.functions.media import media_type_of_address, to_public_url
from sightline.functions.text import render_template


def text_part(text: Column | str) -> Column:
    null_string = lit(None).cast("string")
    return _part(lit(text), null_string, null_string)


def media_part(uri: Column, mime_type: Column | None = None) -> Column:
    """Build a part that references a file by public URL. The MIME type is inferred from the extension if omitted."""
    mime_type = media_type_of_address(uri) if mime_type is None else mime_type
    return _part(lit(None).cast("string"), to_public_url(uri), mime_type)


def labelled_media_parts(uris: Column, label: str) -> Column:
    """Build media parts, each preceded by a label such as ``item {number}:`` so the model can refer to it."""
    pairs = transform(
        uris,
        lambda uri, index: array(
            text_part(render_template(label, number=index + 1)), media_part(uri)
        ),
    )
    return flatten(pairs)


def _part(text: Column, url: Column, mime_type: Column) -> Column:
    return struct(text.alias("text"), url.alias("url"), mime_type.alias("mime_type"))
