"""Prepare a corpus for training. Tables are read from and written to Parquet folders."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forumlens.errors import ForumLensError
from forumlens.llm import plans, warc
from forumlens.llm.bpe import BytePairTokenizer
from forumlens.llm.classifier import Examples
from forumlens.llm.collocations import mine_collocations
from forumlens.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from forumlens.llm.curriculum import SCHEDULE_SCHEMA, mix_sources
from forumlens.llm.embedding_dedup import embedding_duplicates
from forumlens.llm.fingerprints import DEFAULT_SKETCH_FRACTION, with_sketches
from forumlens.llm.folders import resolve_new_path
from forumlens.llm.languages import LanguageFilters
from forumlens.llm.quality import QualityModel
from forumlens.llm.sharding import shuffle_into_shards, write_shards
from forumlens.llm.simhash import drop_near_duplicates
from forumlens.llm.token_files import write_token_files
from forumlens.llm.toxicity import ToxicityModel
from forumlens.runtime import clear_scratch, materialize
from forumlens.sources.formats import require_input

# A handler either returns the DataFrame to write, or writes its own output and returns None.
Handler = Callable[[SparkSession, Namespace], DataFrame | None]

# Maps each label to its model class and the score threshold for predicting class 1.
_CLASSIFIERS = {
    "toxic": (ToxicityModel, plans.TOXICITY_THRESHOLD),
    "quality": (QualityModel, plans.QUALITY_THRESHOLD),
}
_LABEL_OPTION = {"choices": _CLASSIFIERS, "required": True}
_TOKENIZER_OPTION = {
    "help": "a JSON definition of the tokenizers library",
    "required": True,
}
_COMMAND_REGISTRY: dict[str, tuple[Handler, dict[str, dict]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session, and return the exit code."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"forumlens.llm {args.command}").getOrCreate()
    try:
        return run(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command. User errors are printed without a stack trace."""
    try:
        resolve_new_path(spark, args.output)
        if (result := _COMMAND_REGISTRY[args.command][0](spark, args)) is not None:
            result.write.parquet(args.output)
    except ForumLensError as error:
        print(f"forumlens.llm {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forumlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def _register_command(name: str, **options: dict) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMAND_REGISTRY[name] = handler, options
        return handler

    return register


def _option_with_default(value: float | str) -> dict:
    return {"type": type(value), "default": value, "help": "default: %(default)s"}


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(
        require_input(spark, path).path
    )


@_register_command(
    "train",
    label=_LABEL_OPTION,
    labels={"help": "a table of doc_id and the label, 0 or 1", "required": True},
    keep_copies={
        "help": "also learn from near copies within the sample",
        "action": "store_true",
    },
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on a sample of the labelled documents, and save it."""
    documents = _table(spark, args.input)
    labels = _table(spark, args.labels)
    examples = Examples.draw(
        documents, labels, args.label, drop_copies=not args.keep_copies
    )
    _CLASSIFIERS[args.label][0].fit(examples).save(spark, args.output)


@_register_command(
    "filter",
    label=_LABEL_OPTION,
    model={"help": "the folder from train", "required": True},
)
def _filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that are not toxic, or those of good quality."""
    model_cls, threshold = _CLASSIFIERS[args.label]
    return model_cls.load(spark, args.model).keep_harmless(
        _table(spark, args.input), threshold
    )


@_register_command("learn-languages")
def _train_language_filters(spark: SparkSession, args: Namespace) -> None:
    """Learn language filters from all documents that have a lang, and save them."""
    LanguageFilters.fit(_table(spark, args.input)).save(spark, args.output)


@_register_command(
    "identify", model={"help": "the folder from learn-languages", "required": True}
)
def _identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each text's language and how well it fits."""
    return LanguageFilters.load(spark, args.model).identify(_table(spark, args.input))


@_register_command("repair")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair conversations, and write their turns and a report on each into the output folder."""
    repaired = materialize(repair_conversations(_table(spark, args.input)))
    explode_repaired_turns(repaired).write.parquet(f"{args.output}/turns")
    build_repair_report(repaired).write.parquet(f"{args.output}/report")


@_register_command(
    "phrases",
    min_count=_option_with_default(plans.MIN_PHRASE_COUNT),
    limit=_option_with_default(plans.PHRASES_PER_LANGUAGE),
)
def _rank_phrases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank each language's collocations; all of them with a limit of 0."""
    return mine_collocations(
        _table(spark, args.input), args.min_count, limit=args.limit or None
    )


@_register_command(
    "dedup", max_distance=_option_with_default(plans.MAX_HAMMING_DISTANCE)
)
def _dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(_table(spark, args.input), args.max_distance)


@_register_command("link-embeddings", min_cosine=_option_with_default(plans.MIN_COSINE))
def _link_embeddings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mark the near-duplicate vectors within each label."""
    return embedding_duplicates(_table(spark, args.input), args.min_cosine)


@_register_command("sketch", fraction=_option_with_default(DEFAULT_SKETCH_FRACTION))
def _sketch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a sketch from which the overlap with any other text can be estimated."""
    return with_sketches(_table(spark, args.input), args.fraction)


@_register_command(
    "mix",
    schedules={
        "help": 'JSON lines such as {"source": "web", "weights": [3, 1]}',
        "required": True,
    },
    budget_share=_option_with_default(1.0),
    max_epochs=_option_with_default(float(plans.MAX_EPOCHS)),
)
def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put the documents in training order, with each source following its schedule of weights."""
    schedules = spark.read.json(
        require_input(spark, args.schedules).path, SCHEDULE_SCHEMA, mode="FAILFAST"
    )
    return mix_sources(
        _table(spark, args.input), schedules, args.budget_share, args.max_epochs
    ).training_order()


@_register_command(
    "shard", shards=_option_with_default(plans.N_SHARDS), seed=_option_with_default(0)
)
def _shard(spark: SparkSession, args: Namespace) -> None:
    """Shuffle the rows uniformly into shards of equal size."""
    write_shards(
        shuffle_into_shards(_table(spark, args.input), args.shards, args.seed),
        args.output,
    )


@_register_command("encode", tokenizer=_TOKENIZER_OPTION)
def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each text's token ids."""
    return BytePairTokenizer.load(spark, args.tokenizer).encode(
        _table(spark, args.input)
    )


@_register_command(
    "write-tokens",
    tokenizer=_TOKENIZER_OPTION,
    end_id={"type": int, "required": True},
    key=_option_with_default("doc_id"),
)
def _write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the texts as compressed token files, in the order of a key such as the mix's step."""
    write_token_files(
        _table(spark, args.input),
        args.output,
        args.tokenizer,
        args.end_id,
        key=args.key,
    )


@_register_command("write-warc")
def _write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write web pages as archives in which each payload is stored once."""
    warc.write_archives(warc.pages_to_chunks(_table(spark, args.input)), args.output)


@_register_command("read-warc", chunk_bytes=_option_with_default(warc.CHUNK_BYTES))
def _read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn web archives into a table of chunks."""
    return warc.read_archives(spark, args.input, args.chunk_bytes)
