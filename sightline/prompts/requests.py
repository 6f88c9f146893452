"""JSON request bodies for annotation, translation, entity and inspection services."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, struct, to_json, transform, when

from sightline.functions.media import base64_text, is_bucket_uri

# Annotation types to request, mapped to their maximum result count (None omits the limit).
ANNOTATIONS = {
    "TEXT_DETECTION": 10,
    "LABEL_DETECTION": 10,
    "WEB_DETECTION": 10,
    "FACE_DETECTION": None,
    "LANDMARK_DETECTION": 10,
    "OBJECT_LOCALIZATION": 10,
}


def annotation_request(
    uris: Column, annotations: Mapping[str, int | None] = ANNOTATIONS
) -> Column:
    """Build a batch request that applies the same annotation types to every image in ``uris``."""
    features = array(
        *(
            _named_struct(type=lit(kind), maxResults=lit(limit).cast("int"))
            for kind, limit in annotations.items()
        )
    )

    def build_image_request(uri: Column) -> Column:
        source = _named_struct(
            gcsImageUri=when(is_bucket_uri(uri), uri),
            imageUri=when(~is_bucket_uri(uri), uri),
        )
        return _named_struct(image=_named_struct(source=source), features=features)

    return _to_json(requests=transform(uris, build_image_request))


def translation_request(text: Column, target: str = "en") -> Column:
    """Build a translation request, or null if ``text`` is null."""
    return when(text.isNotNull(), _to_json(q=text, target=lit(target)))


def entity_request(text: Column) -> Column:
    """Build an entity analysis request, or null if ``text`` is null."""
    document = _named_struct(type=lit("PLAIN_TEXT"), content=text)
    return when(text.isNotNull(), _to_json(document=document, encodingType=lit("UTF8")))


def inspection_request(content: Column) -> Column:
    """Build a defect-inspection request from image bytes. Base64 needs no JSON escaping."""
    return concat(lit('{"image_bytes": "'), base64_text(content), lit('"}'))


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _to_json(**fields: Column) -> Column:
    return to_json(_named_struct(**fields), {"ignoreNullFields": "true"})
