"""The command line: ``python -m sightline.llm <query> --input <data folder> --output <new folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from sightline.llm import queries
from sightline.session import build_session

COMMANDS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.documents_without_boilerplate,
    queries.boilerplate_templates,
    queries.simhash_components,
    queries.documents_without_repeats,
    queries.kept_word_digests,
    queries.benchmark_matches,
    queries.repaired_conversations,
    queries.mixed_documents,
    queries.section_token_counts,
    queries.stored_token_digests,
    queries.packed_pieces,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet to ``<output>/<query name>``."""
    parser = argparse.ArgumentParser(
        prog="sightline.llm", description="Run a corpus operator on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--input", required=True, help="folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for results; older ones are never replaced",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    name = args.query.__name__
    query_kwargs = (
        {"folder": f"{args.output}/token_files"}
        if args.query is queries.stored_token_digests
        else {}
    )
    args.query(build_session(name), args.input, **query_kwargs).write.parquet(
        f"{args.output}/{name}"
    )


if __name__ == "__main__":
    main()
