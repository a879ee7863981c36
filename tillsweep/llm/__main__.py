"""Apply a training-data operator to its table in a folder, and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tillsweep.llm import queries
from tillsweep.llm.negatives import Mining
from tillsweep.llm.phrase_counts import Counting
from tillsweep.llm.secret_scan import SecretRule
from tillsweep.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.personal_data,
    queries.formatted_chats,
    queries.chat_digests,
    queries.near_duplicates,
    queries.source_mix,
    queries.leaked_secrets,
    queries.trigram_index,
    queries.pattern_search,
    queries.quality_verdicts,
    queries.quality_ledger,
    queries.quality_ablations,
    queries.token_ids,
    queries.nearest_vectors,
    queries.hard_negatives,
    queries.collocations,
    queries.packed_pieces,
    queries.training_sequences,
    queries.packing_audit,
)


def _make_override_parser(
    defaults: Mining | Counting,
) -> Callable[[str], Mining | Counting]:
    """Return a parser that applies `name=number,...` overrides to the default config."""

    def parse_overrides(text: str) -> Mining | Counting:
        overrides = (override.split("=") for override in text.split(","))
        return replace(defaults, **{name: int(value) for name, value in overrides})

    return parse_overrides


# argparse settings for each job-specific parameter.
_OPTIONS = {
    "model_path": {"help": "tokenizer file; default: the usual one in TOKENIZER_DIR"},
    "labels_path": {"help": "Parquet table of page_id and blocked to learn from"},
    "index_path": {"help": "stored result of trigram_index"},
    "mining": {
        "type": _make_override_parser(queries.TRIPLET_MINING_CONFIG),
        "help": "such as positives=1,most_percent=95",
    },
    "anchor_every": {
        "type": int,
        "help": "mine for the ids that this divides; default: 100",
    },
    "counting": {
        "type": _make_override_parser(queries.PHRASE_COUNT_CONFIG),
        "help": "such as min_count=100,longest=5",
    },
    "top": {"type": int, "help": "phrases to list per language; default: 2000"},
    "capacity": {"type": int, "help": "tokens in a sequence; default: 2048"},
    "rules": {
        "nargs": "+",
        "metavar": "KIND=PATTERN",
        "type": lambda text: SecretRule(*text.split("=", 1)),
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillsweep.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument(
            "--output", help="new folder for the result; default: print it"
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            required = parameter.default is parameter.empty
            arg_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **arg_kwargs, **_OPTIONS[name]
            )
    options = vars(parser.parse_args(argv))
    job, input_dir, output_dir = map(options.pop, ("job", "input", "output"))
    result = job(spark or build_session(), input_dir, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(50, truncate=100)


if __name__ == "__main__":
    main()
