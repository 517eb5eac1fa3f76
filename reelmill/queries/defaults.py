"""Default settings for the query entry points."""

from datetime import UTC, date, datetime

from reelmill.settings import Settings, parse_bool_flag

# Use a fixed run time so that results are reproducible.
SETTINGS = Settings(
    run_time=datetime(2024, 1, 8, tzinfo=UTC),
    delete_after_processing=parse_bool_flag("Yes"),
)

# Word budget used to demonstrate a rebuild of the chunk collection.
REBUILD_WORD_BUDGET = 100

# Models are trained on uploads before this date and evaluated on those on or after it.
TRAINING_CUTOFF = date(2023, 11, 1)
