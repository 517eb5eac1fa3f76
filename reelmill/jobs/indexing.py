"""Keep the search indexes in sync with the two collections."""

from functools import partial

from reelmill.models.index import CellIndex
from reelmill.session import run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import COLLECTIONS, CollectionSpec


def update_indexes(corpus: Corpus, settings: Settings) -> None:
    """Build each collection's index, or incrementally update it with the changed postings."""

    def sync_index(spec: CollectionSpec) -> int:
        encoder = corpus.table(spec).encoder()
        return CellIndex(corpus, spec, encoder).synchronise(
            corpus.table(spec, encoder).read()
        )

    with corpus.run("update_indexes", settings.run_time) as counts:
        tasks = {spec.name: partial(sync_index, spec) for spec in COLLECTIONS}
        counts.update(zip(tasks, run_in_parallel(corpus.spark, *tasks.values())))
