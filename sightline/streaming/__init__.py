"""Structured Streaming jobs that update stored tables from incoming files.

Each query's checkpoint is stored with its sink table, so a restart with the same output directory resumes
where it stopped. By default a job processes the available files and exits; with an ``interval``, it keeps running.
"""

from sightline.streaming.alerts import warning_counts_job
from sightline.streaming.revisions import index_growth_job, index_updates_job
from sightline.streaming.sessions import product_sales_job, session_scoring_job

__all__ = [
    "index_growth_job",
    "index_updates_job",
    "product_sales_job",
    "session_scoring_job",
    "warning_counts_job",
]
