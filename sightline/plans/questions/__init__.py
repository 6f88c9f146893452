"""Forum questions: popularity, embeddings, similarity search and topics."""

from sightline.plans.questions.collection import (
    embed_titles,
    popular_questions,
    vectors_jsonl,
)
from sightline.plans.questions.indexing import (
    index_build,
    index_recall,
    index_upsert,
    quantized_index_job,
    question_search_job,
    search_quantized_index,
    search_stored_index,
)
from sightline.plans.questions.similarity import (
    cosine_matrix,
    exact_neighbors,
    least_related_questions,
    related_questions,
    search_titles_by_text,
    similar_question_classes,
    similar_question_pairs,
)
from sightline.plans.questions.titles import search_title_index, title_search_job
from sightline.plans.questions.topics import (
    classify_by_neighbors,
    classify_titles,
    cluster_questions,
    few_shot_prompts,
)

__all__ = [
    "classify_by_neighbors",
    "classify_titles",
    "cluster_questions",
    "cosine_matrix",
    "embed_titles",
    "exact_neighbors",
    "few_shot_prompts",
    "index_build",
    "index_recall",
    "index_upsert",
    "least_related_questions",
    "popular_questions",
    "quantized_index_job",
    "question_search_job",
    "related_questions",
    "search_quantized_index",
    "search_stored_index",
    "search_title_index",
    "search_titles_by_text",
    "similar_question_classes",
    "similar_question_pairs",
    "title_search_job",
    "vectors_jsonl",
]
