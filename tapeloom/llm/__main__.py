"""Apply one corpus operator to an input folder, and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from tapeloom.llm import plans
from tapeloom.runtime import build_session

PLANS = [
    plans.divergence_quality_rules,
    plans.compression_quality_scores,
    plans.ngram_jaccard_join,
    plans.suffix_array_dedup,
    plans.benchmark_decontamination,
    plans.license_scan,
    plans.pii_pseudonyms,
    plans.best_fit_packing,
    plans.rendezvous_shards,
    plans.warc_round_trip,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected plan."""
    parser = argparse.ArgumentParser(prog="tapeloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="run")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument("input", help="the folder of the tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(run=plan)
    args = parser.parse_args(argv)
    args.run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
