import gzip
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tenantlens.plans.loads.activities import ActivityLoad, SummarizedActivityLoad
from tenantlens.plans.loads.retention import ActivityRetention
from tenantlens.plans.loads.summaries import DAILY_ACTIVITY
from tenantlens.sinks.files import Journal
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import ScratchFolder
from tests.support import activity, at, collect_sorted_tuples

CUTOFF = at(5).date()
FIRST_LOAD = [
    *[activity(1, day=0, user_id="forgotten")] * 2,
    activity(2, day=4, user_id="forgotten", published_at=at(6)),
    activity(3, day=4, user_id="forgotten", created_at=None),
    *[activity(4, day=6)] * 2,
    activity(5, day=6, operation=None),
]
LATE_ACTIVITY = activity(6, day=0, user_id="forgotten", published_at=at(9))


def delete(path: str) -> None:
    target = Path(urlparse(path).path)
    shutil.rmtree(target) if target.is_dir() else target.unlink()


def read_stored_text(root: Path) -> str:
    raw_texts = [
        gzip.decompress(file.read_bytes()).decode() for file in root.rglob("*.gz")
    ]
    parquet_texts = [
        str(pq.ParquetFile(file).read().to_pylist()) for file in root.rglob("*.parquet")
    ]
    return "".join(raw_texts + parquet_texts)


def test_interrupted_expiry_and_replayed_load_cause_no_data_loss_or_duplicates(
    spark, source, tmp_path
):
    def delete_or_fail(path: str) -> None:
        if "/raw/" in path:
            raise InterruptedError
        delete(path)

    lake = Lakehouse(spark, str(tmp_path / "lake"))
    load = SummarizedActivityLoad(lake, source(activity_log=FIRST_LOAD))
    load.run()
    with pytest.raises(InterruptedError):
        ActivityRetention(load, delete_or_fail).expire(CUTOFF)

    source(activity_log=[*FIRST_LOAD, LATE_ACTIVITY])
    retention = ActivityRetention(load, delete)
    for cutoff in (CUTOFF, at(1).date()):
        load.run(initial=True)
        retention.expire(cutoff)
        assert collect_sorted_tuples(retention.holdings()) == [
            (1, at(0).date(), 2, 0, 0, 0),
            (1, at(4).date(), 1, 0, 0, 0),
            (1, at(6).date(), 0, 1, 1, 2),
        ]
    assert collect_sorted_tuples(load.read_raw(), "activity_id") == [(4,), (4,), (5,)]
    assert collect_sorted_tuples(lake.quarantined("activities"), "activity_id") == [
        (5,)
    ]
    assert DAILY_ACTIVITY.read(lake).count() == 3
    assert "ann@a.example" in read_stored_text(tmp_path / "lake")
    assert "forgotten" not in read_stored_text(tmp_path / "lake")


def test_expiry_retry_does_not_duplicate_rewritten_rows(lake, source, monkeypatch):
    def record_or_fail(journal: Journal, **state) -> None:
        if "raw" in state.get("kept", []):
            raise InterruptedError
        original_record(journal, **state)

    original_record = Journal.record
    load = ActivityLoad(lake, source(activity_log=FIRST_LOAD))
    load.run()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "record", record_or_fail)
        ActivityRetention(load, delete).expire(CUTOFF)
    ActivityRetention(load, delete).expire(CUTOFF)
    assert collect_sorted_tuples(load.read_raw(), "activity_id") == [(4,), (4,), (5,)]


def test_scratch_folder_rejects_deletes_outside_its_root(spark, tmp_path):
    folder = ScratchFolder(spark)
    for path in (
        tmp_path.as_uri(),
        f"{folder.absolute()}/../other",
        f"{folder.absolute()}-other",
    ):
        with pytest.raises(ValueError, match="not inside"):
            folder.remove_inside(path)
