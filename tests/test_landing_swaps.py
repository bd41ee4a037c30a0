"""Landing partition swaps must be atomic: readers see all old or all new files, wherever the writer crashes."""

import itertools
import shutil

import pytest

from tests.builders import local, write_landing_file
from tillhouse.plans.drills import SimulatedCrash
from tillhouse.sources.files import FileSystem
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.scans import source_file
from tillhouse.sources.swaps import DropFolders

KEPT = "2024-03-03"
AGAIN = "2024-03-04"
FIRST_TIME = "2024-03-05"
EXISTING_FILES = {
    KEPT: {"a.csv": "n\n0\n"},
    AGAIN: {"a.csv": "n\n1\n", "b.csv": "n\n2\n"},
}
INCOMING_FILES = {
    AGAIN: {"b.csv": "n\n3\n", "c.csv": "n\n4\n"},
    FIRST_TIME: {"a.csv": "n\n5\n", "d.csv": "n\n6\n"},
}


class FaultInjectingFileSystem(FileSystem):
    """Simulates a crash after ``steps`` steps. With ``object_store``, a rename is a per-file copy and delete."""

    def __init__(self, zone: LandingZone, steps: int, object_store: bool = False):
        super().__init__(zone.spark, zone.root)
        self.steps = steps
        self.object_store = object_store

    def step(self) -> None:
        self.steps -= 1
        if self.steps < 0:
            raise SimulatedCrash

    def move(self, source: str, target: str) -> None:
        self.step()
        if not self.object_store:
            super().move(source, target)
            return
        source, target = local(source), local(target)
        for file in [source] if source.is_file() else sorted(source.iterdir()):
            target_file = target / file.relative_to(source)
            target_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target_file)
            self.step()
            file.unlink()
            self.step()
        if source.exists():
            source.rmdir()


def make_zone_with_existing_files(spark, folder) -> LandingZone:
    zone = LandingZone(spark, str(folder))
    for day, file_contents in EXISTING_FILES.items():
        for name, text in file_contents.items():
            write_landing_file(zone, "sales", day, text, name)
    return zone


def land(
    zone: LandingZone, fs: FileSystem, files_by_date: dict = INCOMING_FILES
) -> None:
    staging_folders = {day: zone.incoming_folder() for day in files_by_date}
    for day, folder in staging_folders.items():
        local(folder).mkdir(parents=True)
        for name, text in files_by_date[day].items():
            (local(folder) / name).write_text(text)
    DropFolders(fs, "sales").swap_in(staging_folders)


def read_landed_files(zone: LandingZone) -> dict:
    paths_by_date = {
        str(day): zone.drop_files("sales", day) for day in zone.load_dates("sales")
    }
    assert all(
        source_file(path).startswith(f"raw/sales/{day}/")
        for day, paths in paths_by_date.items()
        for path in paths
    )
    return {
        day: {local(path).name: local(path).read_text() for path in paths}
        for day, paths in paths_by_date.items()
    }


@pytest.mark.parametrize("object_store", [False, True])
def test_swap_is_atomic_and_retryable_after_crash_at_any_step(
    spark, tmp_path, object_store
):
    for steps in itertools.count():
        zone = make_zone_with_existing_files(spark, tmp_path / str(steps))
        try:
            land(zone, FaultInjectingFileSystem(zone, steps, object_store))
            break
        except SimulatedCrash:
            assert read_landed_files(zone) in (
                EXISTING_FILES,
                EXISTING_FILES | INCOMING_FILES,
            )
            land(zone, zone.files)
            assert read_landed_files(zone) == EXISTING_FILES | INCOMING_FILES
    assert steps >= 7 and read_landed_files(zone) == EXISTING_FILES | INCOMING_FILES


def test_interrupted_swap_serves_old_data_until_recovery(spark, tmp_path):
    def read_records() -> list[tuple]:
        return sorted(
            (row.n, row.load_date) for row in zone.read_table("sales", ["n"]).collect()
        )

    zone = make_zone_with_existing_files(spark, tmp_path)
    with pytest.raises(SimulatedCrash):
        land(zone, FaultInjectingFileSystem(zone, steps=3))
    assert not local(zone.folder("sales", AGAIN)).exists()
    assert read_records() == [("0", KEPT), ("1", AGAIN), ("2", AGAIN)]

    assert zone.recover() == ["sales"] and zone.recover() == []
    assert read_records() == [
        ("0", KEPT),
        ("3", AGAIN),
        ("4", AGAIN),
        ("5", FIRST_TIME),
        ("6", FIRST_TIME),
    ]
