"""Apply one operator to a Parquet table. Spark's own settings come from `spark-submit`.

The output must not exist yet, except for an archive, which takes further records.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillroll.llm.bpe import BytePairCodec, encode_documents
from tillroll.llm.credentials import redact_secrets
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.embedding_dedup import link_embeddings
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.licences import load_common_licences, read_licences, scan_licences
from tillroll.llm.lsh_forest import LshForest
from tillroll.llm.page_archive import archive_pages
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.token_store import TokenStore
from tillroll.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity
from tillroll.llm.warc_source import read_warc
from tillroll.sources.scratch import scratch_scope

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and discard its intermediate tables once the result is stored."""
    options = _build_parser().parse_args(arguments)
    borrowed = SparkSession.getActiveSession()
    spark = (
        borrowed
        or SparkSession.builder.appName(f"tillroll.llm {options.name}").getOrCreate()
    )
    try:
        with scratch_scope(spark):
            options.command(spark, options)
    finally:
        if not borrowed:
            spark.stop()


def detoxify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn from the documents that are confirmed toxic, and drop all that seem so."""
    docs = spark.read.parquet(options.input)
    model = fit_toxicity(docs, spark.read.parquet(options.labels), options.prior)
    model.drop_toxic(docs, options.threshold).write.parquet(options.output)


def dedup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the document with the least id of each group of copies and near copies."""
    docs = spark.read.parquet(options.input)
    forest = LshForest(options.threshold)
    drop_near_duplicates(docs, forest=forest).write.parquet(options.output)


def decontaminate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the documents that hold a benchmark item, also with other numbers, names or units."""
    docs, benchmark = map(spark.read.parquet, (options.input, options.benchmark))
    drop_contaminated(docs, benchmark).write.parquet(options.output)


def redact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mask secrets, and the logins and hosts that go with them."""
    docs = spark.read.parquet(options.input)
    redact_secrets(docs, length_column=options.length_column).write.parquet(
        options.output
    )


def passages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove from each text the passages that a document with a smaller id also holds."""
    docs = spark.read.parquet(options.input)
    remove_repeated_passages(docs, options.window).write.parquet(options.output)


def licences(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the licences that each document is, or states."""
    known = load_common_licences(spark)
    if options.wordings:
        known = known.unionByName(read_licences(spark, options.wordings))
    scan_licences(spark.read.parquet(options.input), known).write.parquet(
        options.output
    )


def vectors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Group the nearly parallel embeddings of each label, and mark one of each group as kept."""
    embeddings = spark.read.parquet(options.input)
    link_embeddings(embeddings, options.threshold).write.parquet(options.output)


def encode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn each text into byte-level BPE ids."""
    docs = spark.read.parquet(options.input)
    codec = BytePairCodec.load(options.ranks)
    encode_documents(docs, codec).write.parquet(options.output)


def store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store all token ids as one sequence in ORC files, in the order of the documents' ids."""
    docs = spark.read.parquet(options.input)
    TokenStore(spark, options.output).write(docs, options.tokenizer, options.end_id)


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write web pages as WARC files, in which equal large payloads are stored once."""
    archive_pages(spark.read.parquet(options.input), options.output)


def unpack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the records of WARC files into a table, and decode only the wanted payloads."""
    read_warc(spark, options.input, options.where).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)

    def add(command: Command) -> Callable[..., argparse.Action]:
        about = command.__doc__
        own = commands.add_parser(command.__name__, help=about, description=about)
        own.set_defaults(command=command)
        own.add_argument("--input", required=True)
        own.add_argument("--output", required=True)
        return own.add_argument

    option = add(detoxify)
    option("--labels", required=True, help="a table of doc_id and toxic")
    option(
        "--prior",
        type=float,
        help="the share of toxic documents, if not that in the labels",
    )
    option(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="the least score to drop",
    )
    add(dedup)(
        "--threshold", type=float, default=0.8, help="the least Jaccard similarity"
    )
    add(decontaminate)("--benchmark", required=True, help="a table of item_id and text")
    add(redact)(
        "--length-column", help="a column that gets the new length of a masked text"
    )
    add(passages)(
        "--window", type=int, default=13, help="the fewest words of a passage"
    )
    add(licences)(
        "--wordings", help="a folder with a text file for each further licence"
    )
    add(vectors)("--threshold", type=float, default=0.98, help="the least cosine")
    add(encode)("--ranks", required=True, help="a local .tiktoken file")
    option = add(store)
    option("--tokenizer", required=True, help="a local file of the tokenizers library")
    option(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    add(archive)
    add(unpack)(
        "--where", default="true", help="a SQL condition on the records' columns"
    )
    return parser
