"""Set up a corpus, run jobs and streams on it, search it, and run reports on a snapshot."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelmill.encoders.neural import OnnxImageEncoder, OnnxTextEncoder
from reelmill.jobs import (
    frames,
    indexing,
    ingest,
    purge,
    refresh,
    repair,
    setup,
    transcribe,
    videos,
)
from reelmill.jobs.refresh import Models
from reelmill.jobs.searching import search_passages
from reelmill.plans.search import DEFAULT_HIT_COUNT
from reelmill.queries.catalog import discover_queries
from reelmill.session import build_session
from reelmill.settings import Settings, parse_bool_flag
from reelmill.sources import schemas
from reelmill.sources.corpus import Corpus
from reelmill.sources.handles import read_unnumbered_handles
from reelmill.sources.media import list_files
from reelmill.sources.snapshot import Snapshot
from reelmill.streaming import monitors, points, upserts
from reelmill.streaming.landing import LandingZone, run_available_now

_SETTING_PARSERS = {datetime: datetime.fromisoformat, bool: parse_bool_flag}
_OTHER_JOBS = (
    "fetch_queue",
    "backfill",
    "refresh_statistics",
    "finish_chunks",
    "rebuild_chunks",
    "reset_frames",
    "index",
    "repair",
    "purge",
)
_STREAMS = (
    "videos",
    "channels",
    "speech",
    "media",
    "daily_views",
    "alerts",
    "transcription_lag",
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    query_names = sorted(discover_queries())

    def add_command(
        name: str, action: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser

    add_command("list", _list_queries)
    add_command("describe", _describe_query).add_argument(
        "name", choices=query_names, metavar="NAME"
    )

    query = add_command("query", _run_query, "snapshot")
    query.add_argument("name", choices=query_names, metavar="NAME")
    query.add_argument(
        "--output", metavar="FOLDER", help="write Parquet instead of showing rows"
    )

    add_command("setup", _run_setup, "corpus", "snapshot")

    inventory = add_command("inventory", _write_media_inventory, "output")
    inventory.add_argument("folders", nargs="+", metavar="MEDIA_FOLDER")
    inventory.add_argument(
        "--table", metavar="PARQUET", help="an object store's inventory table"
    )

    run = add_command("run", _run, "corpus", "inputs")
    run.add_argument("job", choices=["all", *refresh.JOBS, *_OTHER_JOBS])
    run.add_argument(
        "--handles", metavar="CSV", help="a file with a channel_handle column"
    )
    run.add_argument("--decoder", type=resolve_name, metavar="MODULE:NAME")
    run.add_argument("--speech-model", type=resolve_name, metavar="MODULE:NAME")

    follow = add_command("follow", _run_stream, "corpus", "landing")
    follow.add_argument("stream", choices=_STREAMS)
    follow.add_argument(
        "--every", help="keep running, such as '5 minutes'; else stop when done"
    )

    search = add_command("search", _run_search, "corpus")
    search.add_argument("texts", nargs="+", metavar="TEXT")
    search.add_argument("--hits", type=int, default=DEFAULT_HIT_COUNT)
    search.add_argument(
        "--indexed", action="store_true", help="use the index of 'run index'"
    )

    add_command("show", _show_table, "corpus").add_argument("table")

    for text_command in (run, follow, search):
        text_command.add_argument(
            "--text-encoder", type=OnnxTextEncoder, metavar="ONNX_FOLDER"
        )
    for write_command in (run, follow):
        write_command.add_argument(
            "--image-encoder", type=OnnxImageEncoder, metavar="ONNX_FOLDER"
        )
        for setting in fields(Settings):
            parse_value = _SETTING_PARSERS.get(setting.type, setting.type)
            write_command.add_argument(
                f"--{setting.name.replace('_', '-')}", type=parse_value
            )
    return parser


def _get_provided_options(options: argparse.Namespace, dataclass_type: type) -> dict:
    """Return the provided CLI options that correspond to fields of a dataclass."""
    values = {
        field.name: getattr(options, field.name, None)
        for field in fields(dataclass_type)
    }
    return {name: value for name, value in values.items() if value is not None}


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(**_get_provided_options(options, Settings))


def _build_models(options: argparse.Namespace) -> Models:
    return Models(**_get_provided_options(options, Models))


def _session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _corpus(options: argparse.Namespace) -> Corpus:
    return Corpus(_session(options), options.corpus)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _describe_query(options: argparse.Namespace) -> None:
    """Describe a query's purpose and output."""
    print(inspect.getdoc(discover_queries()[options.name]))


def _run_query(options: argparse.Namespace) -> None:
    """Run a query on a snapshot."""
    result = discover_queries()[options.name](_session(options), options.snapshot)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run_setup(options: argparse.Namespace) -> None:
    """Create a corpus's missing stores and load them from a snapshot."""
    corpus = _corpus(options)
    setup.set_up(corpus, Snapshot(corpus.spark, options.snapshot))
    setup.describe_stores(corpus).show()


def _write_media_inventory(options: argparse.Namespace) -> None:
    """Write a media file inventory to a new Parquet folder, for use as the media_files input."""
    files = list_files(_session(options), *options.folders, inventory=options.table)
    files.write.parquet(options.output)


def _run(options: argparse.Namespace) -> None:
    """Run a job on a corpus; 'all' runs ingest, transcribe and extract_frames in that order."""
    settings = _build_settings(options)
    models = _build_models(options)
    corpus = _corpus(options)
    inputs = Snapshot(corpus.spark, options.inputs)
    handles_path = options.handles
    handles = (
        read_unnumbered_handles(corpus.spark, handles_path) if handles_path else None
    )
    match options.job:
        case "fetch_queue":
            ingest.write_fetch_queue(
                corpus, handles or inputs.handle_list, inputs, settings
            )
        case "purge":
            purge.purge(corpus, handles or inputs.handle_list, inputs, settings)
        case "repair":
            repair.repair(corpus, inputs.media_files, settings)
        case "reset_frames":
            frames.reset_frames(corpus, settings, models.image_encoder)
        case "backfill":
            videos.backfill(corpus, inputs.video_infos, inputs.media_files, settings)
        case "refresh_statistics":
            videos.refresh_statistics(corpus, inputs.video_infos, settings)
        case "finish_chunks":
            transcribe.finish_chunks(corpus, settings, models.text_encoder)
        case "rebuild_chunks":
            transcribe.rebuild_chunks(corpus, settings, models.text_encoder)
        case "index":
            indexing.update_indexes(corpus, settings)
        case job:
            jobs = refresh.JOBS if job == "all" else [job]
            refresh.refresh(corpus, inputs, settings, jobs, handles, models)


def _run_stream(options: argparse.Namespace) -> None:
    """Stream landing zone files into a corpus, resuming from the last checkpoint."""
    writer = _build_stream_writer(options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_stream_writer(options: argparse.Namespace) -> DataStreamWriter:
    get_settings = partial(_build_settings, options)
    models = _build_models(options)
    corpus = _corpus(options)
    read_stream = LandingZone(corpus.spark, options.landing).stream
    match options.stream:
        case "videos":
            return upserts.stream_video_upserts(
                corpus, read_stream(schemas.VIDEO_INFOS)
            )
        case "channels":
            return upserts.stream_channel_upserts(
                corpus, read_stream(schemas.CHANNEL_RESPONSES)
            )
        case "speech":
            results = read_stream(schemas.SPEECH_RESULTS)
            return points.stream_speech_results(
                corpus, results, get_settings, models.text_encoder
            )
        case "media":
            media = read_stream(schemas.MEDIA_FILES)
            return points.stream_media_files(
                corpus, media, get_settings, models.image_encoder
            )
        case "daily_views":
            return monitors.follow_daily_views(corpus, read_stream(schemas.VIDEO_INFOS))
        case "alerts":
            requests = Snapshot(corpus.spark, options.landing).requests
            return monitors.stream_alerts(corpus, read_stream(schemas.FRAMES), requests)
        case _:
            media = read_stream(schemas.MEDIA_FILES)
            results = read_stream(schemas.SPEECH_RESULTS)
            return monitors.stream_transcription_matches(
                corpus, media, results, get_settings().media
            )


def _run_search(options: argparse.Namespace) -> None:
    """Find the passages most similar to each query text. Use the encoder that embedded them."""
    corpus = _corpus(options)
    encoder = _build_models(options).text_encoder
    queries = list(enumerate(options.texts, start=1))
    requests = corpus.spark.createDataFrame(
        queries, "request_id bigint, query_text string"
    )
    passages = search_passages(corpus, requests, encoder, options.hits, options.indexed)
    passages.orderBy("request_id", "rank").show(
        len(queries) * options.hits, truncate=80
    )


def _show_table(options: argparse.Namespace) -> None:
    """Show rows from a corpus table, such as run_counts, quarantine or downloads."""
    _corpus(options).read(options.table).show(50, truncate=60)
