"""Helpers for simulating a crash in a test warehouse."""

from pathlib import Path


def to_local_path(uri):
    """Convert a warehouse directory URI to a local path."""
    return Path(uri.removeprefix("file:"))


def delete_last_commits(warehouse):
    """Delete each stream's latest checkpoint commit, simulating a crash between writing a batch and committing it."""
    for commits_dir in to_local_path(warehouse.progress_folder("")).rglob("commits"):
        last_batch_id = max(
            (path.name for path in commits_dir.iterdir() if path.name.isdigit()),
            key=int,
        )
        for filename in (last_batch_id, f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)
