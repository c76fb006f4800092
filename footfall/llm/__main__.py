"""Run a corpus query on a data folder: python -m footfall.llm NAME --data FOLDER."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from footfall.llm import queries
from footfall.session import build_session

QUERIES = (
    queries.texts_with_surrogates,
    queries.near_duplicate_documents,
    queries.token_counts,
    queries.packed_sequences,
    queries.repeated_words,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.near_duplicate_embeddings,
    queries.texts_without_boilerplate,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet, or show the first rows."""
    parser = ArgumentParser(prog="footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="a folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else its top is shown"
        )
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
