"""Process logs from a cluster that calls external models: alerts, latencies, replies and conversations."""

from sightline.plans.logs.conversations import chat_histories, chat_prefix_job
from sightline.plans.logs.monitoring import (
    latency_percentiles_approx,
    latency_report_job,
    pod_warning_job,
)
from sightline.plans.logs.recommendations import (
    media_prompt_parts,
    rank_candidates,
    recommendation_job,
)
from sightline.plans.logs.replies import json_results, text_chain_job
from sightline.plans.logs.reply_files import reply_folder_job
from sightline.plans.logs.verdicts import defect_verdict_job

__all__ = [
    "chat_histories",
    "chat_prefix_job",
    "defect_verdict_job",
    "json_results",
    "latency_percentiles_approx",
    "latency_report_job",
    "media_prompt_parts",
    "pod_warning_job",
    "rank_candidates",
    "recommendation_job",
    "reply_folder_job",
    "text_chain_job",
]
