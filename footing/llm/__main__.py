"""Run one corpus query over a data folder and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from footing.llm.queries import QUERIES
from footing.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m footing.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"footing {args.query}")
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
