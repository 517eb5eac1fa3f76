"""A snapshot is a directory that contains each input table and store as '<name>.parquet'.

A live corpus directory can be read in the same way, with each store at its latest commit.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.session import configure_session
from reelmill.sources import schemas
from reelmill.sources.schemas import TableSpec, to_ddl
from reelmill.sources.table import Layer, Table


def _table_property(spec: TableSpec) -> property:
    return property(lambda snapshot: snapshot.read(spec), doc=f"The table {spec.name}.")


class Snapshot:
    """Reads the tables of a snapshot with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        table = self._live(spec)
        if table.exists():
            return table.read().select(*spec.columns)
        return self.spark.read.schema(to_ddl(spec.columns)).parquet(self._plain(spec))

    def layers(self, spec: TableSpec) -> list[Layer]:
        """Return a table's current Parquet directories, for use as the base of another table."""
        table = self._live(spec)
        return (
            table.layers()
            if table.exists()
            else [Layer.at(self.spark, self._plain(spec))]
        )

    def encoder(self, spec: TableSpec) -> str | None:
        """Return the name of the encoder that built a collection, if recorded."""
        return self._live(spec).encoder()

    def _live(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.folder}/{spec.name}", spec)

    def _plain(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    handle_list = _table_property(schemas.HANDLE_LIST)
    channel_responses = _table_property(schemas.CHANNEL_RESPONSES)
    playlist_pages = _table_property(schemas.PLAYLIST_PAGES)
    video_infos = _table_property(schemas.VIDEO_INFOS)
    speech_results = _table_property(schemas.SPEECH_RESULTS)
    media_files = _table_property(schemas.MEDIA_FILES)
    requests = _table_property(schemas.SEARCH_REQUESTS)
    channels = _table_property(schemas.CHANNELS)
    videos = _table_property(schemas.VIDEOS)
    transcripts = _table_property(schemas.TRANSCRIPTS)
    chunks = _table_property(schemas.CHUNKS)
    frames = _table_property(schemas.FRAMES)
