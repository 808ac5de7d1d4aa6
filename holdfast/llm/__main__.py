"""Command-line interface that runs a corpus operator with default settings and writes the result."""

import argparse
from collections.abc import Sequence

from holdfast.llm import queries
from holdfast.llm.chat import format_conversations
from holdfast.llm.tables import read_corpus_table
from holdfast.session import build_session

COMMANDS = {
    "contamination": queries.benchmark_contamination,
    "near-duplicates": queries.near_duplicates,
    "encode": queries.sentencepiece_round_trip,
    "remove-repeats": queries.repeated_text_removal,
    "quality": queries.document_quality,
    "personal-data": queries.personal_data,
    "licenses": queries.license_scan,
    "count-tokens": queries.word_piece_counts,
    "languages": queries.language_predictions,
    "format-chats": lambda spark, source: format_conversations(
        read_corpus_table(spark, source, "conversations")
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="holdfast.llm", description="Training-data operators."
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "--source", required=True, help="a folder of tables, or catalog:<database>"
    )
    parser.add_argument(
        "--output-path", required=True, help="a new folder for the Parquet result"
    )
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(), args.source).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
