"""Upkeep of the published warehouse: merging small files, dropping what no kept version needs.

Every load leaves a folder of new plays and a staging copy behind. Upkeep keeps the
newest versions and merges the play folders they have in common into one per scan day. Merged
files are written first and then committed, so a complete version is readable throughout.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from airwaves.plans.load import WarehouseStore, day_of, subfolders
from airwaves.schemas import PLAY


@dataclass
class UpkeepReport:
    merged: int = 0
    dropped_versions: list[int] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)
    left: list[str] = field(default_factory=list)


def _in_use(store: WarehouseStore, row: dict) -> set[str]:
    return {row["artist"], row["song"], row["play"], row["quarantine"] or "", *store.listed_folders(row)}


def maintain_warehouse(store: WarehouseStore, keep: int = 2) -> UpkeepReport:
    """Keep the newest ``keep`` versions, unchanged, with fewer files; drop the others.

    Folders are removed only where ``store`` itself has written them. Folders of earlier
    runs that nothing needs any more are listed in ``left``, to be removed by whoever owns
    the storage. A second call changes nothing.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    report = UpkeepReport()
    kept, old = store.versions()[:keep], store.versions()[keep:]
    if not kept:
        return report
    listed = {row["version"]: store.listed_folders(row) for row in kept}
    shared = [f for f in listed[kept[-1]["version"]] if all(f in others for others in listed.values())]
    times = Counter(map(day_of, shared))
    # A folder that may hold several days is taken apart, together with all others.
    crowded = shared if None in times else [f for f in shared if times[day_of(f)] > 1]
    if crowded:
        folder = store.new_version_folder()
        merged, _ = store.write_plays(store.spark.read.schema(PLAY).parquet(*crowded), folder)
        for row in reversed(kept):
            others = [f for f in listed[row["version"]] if f not in crowded]
            names = store.write_folder_list(f"{folder}/{row['version']}", [*merged, *others])
            store.commits.commit({**row, "play": names})
        report.merged = len(crowded)
    if old:
        store.commits.commit({"kind": "upkeep", "version": kept[-1]["version"]})
        report.dropped_versions = [r["version"] for r in old]
    # Loads that committed meanwhile count; those still under way start again from the merged files.
    store.commits.refresh()
    staging = store.commits.latest(kind="staging")
    needed = {path for row in store.versions() for path in _in_use(store, row)} | {staging["path"] if staging else ""}

    def unused(folder: str) -> list[str]:
        """The outermost folders, from ``folder`` down, that no kept version reads."""
        if any(f"{folder}/".startswith(f"{path}/") for path in needed if path):
            return []
        if any(path.startswith(f"{folder}/") for path in needed):
            return [each for part in subfolders(store.spark, folder) for each in unused(part)]
        return [folder]

    for folder in sorted(_written(store)):
        if _exists(store, folder):
            (report.removed if folder in store.made else report.left).extend(unused(folder))
    for path in report.removed:
        _remove(store, path)
    return report


def _written(store: WarehouseStore) -> set[str]:
    """The folders of all loads: one per staging copy, and one per version with a part for each table."""
    rows = store.commits.rows()
    tables = {path.rpartition("/")[0] for r in rows if r["kind"] == "warehouse" for path in (r["artist"], r["quarantine"]) if path}
    return tables | {r["path"] for r in rows if r["kind"] == "staging"} | store.made


def _path(store: WarehouseStore, folder: str):
    jvm = store.spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration()), path


def _exists(store: WarehouseStore, folder: str) -> bool:
    files, path = _path(store, folder)
    return files.exists(path)


def _remove(store: WarehouseStore, folder: str) -> None:
    files, path = _path(store, folder)
    files.delete(path, True)
