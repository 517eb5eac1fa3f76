"""Run the three main jobs in order on one corpus."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.jobs import frames, ingest, transcribe
from reelmill.operators.embedding import ImageEncoder, TextEncoder
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.media import Decoder, SpeechModel
from reelmill.sources.snapshot import Snapshot

JOBS = ("ingest", "transcribe", "extract_frames")


@dataclass(frozen=True)
class Models:
    """Pluggable pipeline components. All of them run on the executors.

    Attributes:
        decoder: Reads frames from the media files. If None, the landed pixel data is used.
        speech_model: Transcribes the media files. If None, the landed speech results are used.
    """

    text_encoder: TextEncoder = transcribe.DEFAULT_ENCODER
    image_encoder: ImageEncoder = frames.DEFAULT_ENCODER
    decoder: Decoder | None = None
    speech_model: SpeechModel | None = None


DEFAULT_MODELS = Models()


def refresh(
    corpus: Corpus,
    landed: Snapshot,
    settings: Settings,
    jobs: Collection[str] = JOBS,
    handles: DataFrame | None = None,
    models: Models = DEFAULT_MODELS,
) -> None:
    """Run all or a subset of `JOBS`. Each job reads the previous job's committed output.

    Args:
        landed: The raw input logs and the file store.
        handles: The creators to follow. Defaults to `landed.handle_list`.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown_jobs)}; choose from {JOBS}")
    media = landed.media_files
    if "ingest" in jobs:
        ingest.ingest(
            corpus, landed.handle_list if handles is None else handles, landed, settings
        )
    if "transcribe" in jobs and (model := models.speech_model):
        transcribe.transcribe_files(corpus, media, model, settings, models.text_encoder)
    elif "transcribe" in jobs:
        transcribe.transcribe(
            corpus, landed.speech_results, settings, models.text_encoder
        )
    if "extract_frames" in jobs:
        frames.extract_frames(
            corpus, media, settings, models.image_encoder, models.decoder
        )
