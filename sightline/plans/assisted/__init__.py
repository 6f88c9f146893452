"""Jobs that run a user-supplied model for text generation, embeddings and media analysis."""

from sightline.plans.assisted.embeddings import embedding_job, model_retrieval_job
from sightline.plans.assisted.language import (
    chat_reply_job,
    generation_job,
    resumable_model_job,
)
from sightline.plans.assisted.media import image_annotation_job, media_description_job

__all__ = [
    "chat_reply_job",
    "embedding_job",
    "generation_job",
    "image_annotation_job",
    "media_description_job",
    "model_retrieval_job",
    "resumable_model_job",
]
