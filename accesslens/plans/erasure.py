"""Erase a user from the stored log, older versions included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.plans.ingest import adopt_snapshot, published
from accesslens.session import scratch_dir
from accesslens.sources.store import SnapshotStore
from accesslens.sources.tables import table_path

FORGOTTEN_USER = "member007"


def forget_user(store: SnapshotStore, target: str, user: str) -> SnapshotStore:
    """A store at ``target`` with all versions of this one, but without the rows
    whose ``remote_user`` is exactly ``user``.

    Readers and ingests move to the new store; then the old folder, which this
    function never touches, can be deleted as a whole, with segments that stopped
    runs left in it. High-water marks stay as they were, so an ingest of the same
    files does not bring the user back. Each segment is copied once, whatever
    number of versions share it, and versions published meanwhile are copied too.
    The daily summary holds no users; a refresh makes it anew in the new store.
    """
    clean = SnapshotStore(store.spark, target, layout=store.layout)
    if clean.current() is not None:
        raise ValueError(f"{target} holds a store already")
    stays = ~F.col("remote_user").eqNullSafe(F.lit(user))
    copies: dict[str, str] = {}
    number = 0
    while number < store.newest("versions"):
        number += 1
        version = store.version(number)
        for seg in version.segments:
            if seg not in copies:
                rows = store.read_segment(seg, version.layout, version.later).where(stays)
                copies[seg] = clean.write_segment(rows, layout=version.layout)
        files = version.files and clean.write_files(store.read_files(version.files))
        clean.publish([copies[seg] for seg in version.segments], {s: version.mark_of(s) for s in version.marks},
                      version.deduped, files, version.note, version.layout, after=number - 1, later=version.later)
    return clean


FORGET_USER_SQL = f"SELECT * FROM log_snapshot WHERE remote_user IS DISTINCT FROM '{FORGOTTEN_USER}'"


def run_forget_user(spark: SparkSession, folder: str) -> DataFrame:
    """The history without one user, from a store that never held their rows."""
    store = SnapshotStore(spark, scratch_dir(spark, "store"))
    adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    return published(forget_user(store, scratch_dir(spark, "store-without-user"), FORGOTTEN_USER))
