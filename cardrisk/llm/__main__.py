"""Run one corpus query on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cardrisk.llm import queries
from cardrisk.runtime import build_session, scratch_scope

_QUERIES = (
    queries.spot_signature_duplicates,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.identify_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.personal_data,
    queries.mix_sources,
    queries.pack_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="cardrisk.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument(
            "data", metavar="DATA", help="the folder that holds the tables"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session("cardrisk.llm")
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
