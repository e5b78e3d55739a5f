import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caremart.sources import Sources
from caremart.sources.row_groups import coalesce_ranges
from caremart.time_window import TimeWindow
from tests.support import at, to_multiset, collect_operator_metrics

START = at("2023-01-01")
TIMESTAMPS = [START + timedelta(hours=hour) for hour in range(2400)]
# One event arrives three months late, and one has a null timestamp.
TIMESTAMPS[2300], TIMESTAMPS[5] = TIMESTAMPS[30], None
IDS = [None if index == 31 else index for index in range(len(TIMESTAMPS))]
SECOND_DAY = TimeWindow.of("2023-01-02", "2023-01-03")


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes the events as ten 10-day files, one row group per day."""

    def write(unit="us", **options):
        table_dir = tmp_path / "a b%20é" / "care_events.parquet"
        table_dir.mkdir(parents=True)
        events = pa.table(
            {"event_id": IDS, "recorded_at": pa.array(TIMESTAMPS, pa.timestamp(unit))}
        )
        for index, batch in enumerate(events.to_batches(240)):
            pq.write_table(pa.table(batch), table_dir / f"part {index}", 24, **options)
        return Sources(spark, table_dir.parent)

    return write


def get_ids_in_window(window):
    start = window.start or START
    end = window.end or at("2999-01-01")
    return to_multiset(
        (event_id,) for event_id, ts in zip(IDS, TIMESTAMPS) if ts and start <= ts < end
    )


@pytest.mark.parametrize(
    ("window", "days_read"),
    [
        (SECOND_DAY, 2),
        (TimeWindow.of("2023-01-10 23:00", "2023-01-11 00:00:01"), 4),
        (TimeWindow.of("2023-04-09"), 3),
        (TimeWindow.of(end="2022-01-01"), 1),
    ],
)
def test_prunes_row_groups_outside_window(
    stored, without_broadcasts, window, days_read
):
    """The row groups containing the late event and the null ID may also be scanned."""
    df = stored().within("care_events", "recorded_at", window).select("event_id")
    assert to_multiset(df) == get_ids_in_window(window)
    assert (
        max(count for _, count in collect_operator_metrics(df, "numOutputRows"))
        == 24 * days_read
    )


@pytest.mark.parametrize(
    "options",
    [
        {"write_statistics": False},
        {"write_statistics": ["recorded_at"]},
        {"unit": "ms"},
    ],
)
def test_files_without_usable_statistics_return_all_matching_rows(stored, options):
    df = stored(**options).within("care_events", "recorded_at", SECOND_DAY)
    assert to_multiset(df.select("event_id")) == get_ids_in_window(SECOND_DAY)


def test_coalesce_ranges_covers_inputs_and_excludes_widest_gaps():
    assert coalesce_ranges([(50, 60), (1, 9), (2, 3), (10, 12), (20, 21)], 2) == [
        (1, 21),
        (50, 60),
    ]
    rng = random.Random(0)
    for max_ranges in range(1, 30):
        ranges = [(low, low + rng.randrange(20)) for low in rng.sample(range(500), 25)]
        coalesced = coalesce_ranges(ranges, max_ranges)
        assert len(coalesced) <= max_ranges
        assert all(
            any(a <= low and high <= b for a, b in coalesced) for low, high in ranges
        )
