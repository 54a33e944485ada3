"""Tests that upload discovery lists only changed folders and ingests each photo exactly once."""

import os
from datetime import timedelta

import pytest

from airtally.streaming import uploads
from airtally.streaming.uploads import UploadTracker
from tests.support import at, sorted_tuples, work_of

ONE_PIXEL_IMAGE = b"P5\n1 1\n255\n\0"


@pytest.fixture
def upload(tmp_path):
    """Return a helper that writes a file and gives each modified folder a new mtime far in the past."""
    mtimes = iter(range(1000, 2000))

    def write_file(name, content=ONE_PIXEL_IMAGE):
        path = tmp_path / "photos" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        for folder in path.parents[: name.count("/") + 1]:
            if folder.stat().st_mtime > 2000:
                os.utime(folder, (0, next(mtimes)))

    return write_file


def take(tracker, poll_index=0):
    """Poll once, advance the tracker, and return the listed folders and ingested file names."""
    if (scan_df := tracker.look(poll_index)) is None:
        return [], []
    batches = tracker.new_batches(scan_df, None)
    file_names = [
        name
        for files_df, _ in batches
        for (name,) in sorted_tuples(files_df, "file_name")
    ]
    tracker.advance(scan_df)
    return [
        folder
        for (folder,) in sorted_tuples(scan_df.filter("kind = 'listed'"), "folder")
    ], file_names


def test_only_changed_folders_are_listed(spark, tmp_path, upload):
    for name in (
        "a/2025-06-15/1.ppm",
        "a/2025-06-16/2.ppm",
        "b/2025-06-16/3.ppm",
        "b/2025-06-16/notes.txt",
    ):
        upload(name)
    upload("b/2025-06-16/4.ppm", b"")
    tracker = UploadTracker(
        spark, str(tmp_path / "photos"), "*.ppm", str(tmp_path / "output")
    )
    assert take(tracker)[1] == ["1.ppm", "2.ppm", "3.ppm"]
    assert take(tracker) == ([], [])
    upload("a/2025-06-15/0.ppm")
    assert take(tracker) == (["/a/2025-06-15"], ["0.ppm"])
    upload("b/2025-06-16/4.ppm")
    upload("a/2025-06-17/5.ppm")
    assert take(tracker) == (
        ["/a", "/a/2025-06-17", "/b/2025-06-16"],
        ["4.ppm", "5.ppm"],
    )
    assert tracker.skipped().isEmpty()


def test_idle_folder_is_polled_less_frequently(spark, tmp_path, upload, monkeypatch):
    monkeypatch.setattr(uploads, "QUIET_AFTER", timedelta(0))
    monkeypatch.setattr(uploads, "TURNS_PER_QUIET_FOLDER", 2)
    upload("1.ppm")
    tracker = UploadTracker(
        spark, str(tmp_path / "photos"), "*.ppm", str(tmp_path / "output")
    )
    take(tracker)
    upload("2.ppm")
    assert sorted(tracker.look(poll_index) is None for poll_index in (1, 2)) == [
        False,
        True,
    ]
    assert take(tracker) == ([""], ["2.ppm"])


def make_backlog(session, tmp_path, upload, num_photos):
    """Upload photos from three cameras, numbered in mtime order, and return a tracker and its initial scan."""
    for i in range(num_photos):
        upload(name := f"{i % 3}/{i:02}.ppm")
        os.utime(tmp_path / "photos" / name, (0, i + 1))
    tracker = UploadTracker(
        session, str(tmp_path / "photos"), "*.ppm", str(tmp_path / "output")
    )
    return tracker, tracker.look(0)


def test_backlog_is_ingested_oldest_first_in_full_batches_across_interruption(
    spark, tmp_path, upload
):
    def get_photo_numbers(batch):
        return [int(name[:2]) for (name,) in sorted_tuples(batch[0], "file_name")]

    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    tracker, scan_df = make_backlog(no_coalesce_session, tmp_path, upload, 17)
    ingested_batches = [get_photo_numbers(next(tracker.new_batches(scan_df, 5)))]
    ingested_batches += map(get_photo_numbers, tracker.new_batches(tracker.look(0), 5))
    assert ingested_batches == [
        list(range(17))[start : start + 5] for start in range(0, 17, 5)
    ]


@pytest.mark.alone
def test_subsequent_backlog_batches_run_one_spark_job_each(spark, tmp_path, upload):
    tracker, scan_df = make_backlog(spark, tmp_path, upload, 12)
    batches = tracker.new_batches(scan_df, 2)
    next(batches)
    with work_of(spark) as metrics:
        assert [batch_id for _, batch_id in batches] == [2, 3, 4, 5, 6]
    assert metrics.jobs <= 5
