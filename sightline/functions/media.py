"""MIME type detection and URI helpers for images, audio, video and documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    lit,
    replace,
    substr,
    substring,
    when,
)

DEFAULT_MIME_TYPE = "application/octet-stream"
BUCKET_SCHEME = "gs://"
PUBLIC_BUCKET_URL = "https://storage.example/"

# MIME types keyed by file extension.
MIME_TYPES_BY_EXTENSION = {
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "mp4": "video/mp4",
    "mp3": "audio/mpeg",
    "pdf": "application/pdf",
}

# MIME types keyed by file signature (magic bytes).
MIME_TYPES_BY_SIGNATURE = {
    b"\x89PNG\r\n\x1a\n": "image/png",
    b"\xff\xd8\xff": "image/jpeg",
    b"GIF8": "image/gif",
    b"%PDF": "application/pdf",
}


def media_type_of_address(address: Column) -> Column:
    """Infer the MIME type from a URI's file extension (case-insensitive)."""
    matches = (
        when(address.rlike(rf"(?i)\.{ext}\z"), mime)
        for ext, mime in MIME_TYPES_BY_EXTENSION.items()
    )
    return coalesce(*matches, lit(DEFAULT_MIME_TYPE))


def media_type_of_bytes(content: Column) -> Column:
    """Infer the MIME type from a file's magic bytes."""
    matches = (
        when(substring(content, 1, len(signature)) == lit(signature), mime)
        for signature, mime in MIME_TYPES_BY_SIGNATURE.items()
    )
    return coalesce(*matches, lit(DEFAULT_MIME_TYPE))


def is_bucket_uri(address: Column) -> Column:
    return address.startswith(BUCKET_SCHEME)


def to_public_url(address: Column, bucket_url: str = PUBLIC_BUCKET_URL) -> Column:
    """Convert a bucket URI to its public URL, leaving other URIs unchanged."""
    object_name = substr(address, lit(len(BUCKET_SCHEME) + 1))
    return when(is_bucket_uri(address), concat(lit(bucket_url), object_name)).otherwise(
        address
    )


def base64_text(content: Column) -> Column:
    """Encode as standard Base64 without line breaks. Spark's ``base64`` wraps lines at 76 characters."""
    return replace(base64(content), lit("\r\n"), lit(""))
