"""Compaction of the small folders written by incremental loads, to keep reads fast."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from itertools import takewhile

from larder.session import run_concurrently
from larder.sources.layer import Layer, Load, Snapshot, Table, get_latest_rows

MAX_FOLDERS = 32


def compact(
    layer: Layer, max_folders: int = MAX_FOLDERS, max_folder_bytes: float = math.inf
) -> Snapshot:
    """Merge the newest folders of each unpartitioned table with more than `max_folders`. Query results are unchanged.

    A folder over `max_folder_bytes`, and all older ones, are neither counted nor rewritten.
    """
    with layer.begin() as load:
        merge_actions = []
        for table in layer.tables:
            newest_first = reversed(load.before.folders_of(table).items())
            candidates = dict(
                reversed(
                    list(
                        takewhile(
                            lambda entry: entry[1] <= max_folder_bytes, newest_first
                        )
                    )
                )
            )
            if not table.partitioned_by and len(candidates) > max_folders:
                merge_actions.append(
                    partial(
                        _merge_folders,
                        load,
                        table,
                        _select_folders_to_merge(candidates, max_folders // 2),
                    )
                )
        run_concurrently(layer.spark, merge_actions)
        return load.commit()


def find_obsolete_folders(layer: Layer, keep_loads: int) -> list[str]:
    """List table folders from failed or superseded loads that none of the last `keep_loads` snapshots references.

    Nothing is deleted here. Retain enough snapshots to cover the longest-running reader.
    """
    if keep_loads < 1:
        raise ValueError("At least the current state has to be kept.")
    latest_load_no = layer.snapshot().load_no
    retained = [
        layer.snapshot(load_no)
        for load_no in range(
            max(latest_load_no - keep_loads + 1, 0), latest_load_no + 1
        )
    ]
    referenced = {
        folder.rpartition("/")[0]
        for snapshot in retained
        for folders in snapshot.folders.values()
        for folder in folders
    }
    return [
        layer.folder / f"{table.name}/{load_folder}"
        for table in layer.tables
        if layer.folder.exists(table.name)
        for load_folder in layer.folder.subfolders(table.name)
        if int(load_folder.removeprefix("load=").partition("-")[0])
        <= retained[0].load_no
        and f"{table.name}/{load_folder}" not in referenced
    ]


def _merge_folders(load: Load, table: Table, folders: list[str]) -> None:
    df = load.before.scan(table, folders=folders)
    if not table.revised_at:
        df = get_latest_rows(table, df)
    # A tombstone must be retained while an older folder may still contain the row it deletes.
    if table.live_if and len(folders) == len(load.before.folders_of(table)):
        df = df.where(table.live_if)
    load.replace(table, df.repartitionByRange(*table.key), folders)


def _select_folders_to_merge(sizes: Mapping[str, int], max_unmerged: int) -> list[str]:
    """Select the newest folders, stopping at one larger than their combined size so old data is rarely rewritten."""
    folders = list(sizes)
    start = max_unmerged
    while start > 0 and sizes[folders[start - 1]] <= sum(
        sizes[folder] for folder in folders[start:]
    ):
        start -= 1
    return folders[start:]
