"""Run a corpus job on a folder of tables and store its result as Parquet."""

from argparse import ArgumentParser

from tailwatch.llm import jobs
from tailwatch.runtime import build_session

JOBS = (
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.near_duplicate_counts,
    jobs.repeated_passages,
    jobs.personal_data_report,
    jobs.piece_ids,
    jobs.packed_sequences,
    jobs.formatted_conversations,
    jobs.approximate_neighbours,
    jobs.exact_neighbours,
)


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(prog="tailwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("data", help="folder of <table>.parquet")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
