"""Ingestion, retrieval and prompt generation for extracted document pages and their images."""

from sightline.plans.documents.answers import (
    codebase_bundle_job,
    multimodal_rag_job,
    source_tree_job,
    text_rag_job,
)
from sightline.plans.documents.entities import entity_mentions
from sightline.plans.documents.ingest import document_ingest_job, image_catalog
from sightline.plans.documents.picture_answers import picture_rag_job
from sightline.plans.documents.pictures import (
    annotation_requests,
    image_files_job,
    inspection_request_job,
)
from sightline.plans.documents.retrieval import (
    search_chunks,
    search_citations,
    search_images_by_image,
    search_images_by_text,
    search_pages,
    search_stored_vectors,
)
from sightline.plans.documents.word_search import search_word_index, word_index_job

__all__ = [
    "annotation_requests",
    "codebase_bundle_job",
    "document_ingest_job",
    "entity_mentions",
    "image_catalog",
    "image_files_job",
    "inspection_request_job",
    "multimodal_rag_job",
    "picture_rag_job",
    "search_chunks",
    "search_citations",
    "search_images_by_image",
    "search_images_by_text",
    "search_pages",
    "search_stored_vectors",
    "search_word_index",
    "source_tree_job",
    "text_rag_job",
    "word_index_job",
]
