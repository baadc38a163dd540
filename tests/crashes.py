"""Fault injection helpers that crash a job just before or just after a new table version is published."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from shelfcast.sources.files import Folder


class SimulatedCrash(Exception):
    """A failure injected by a test."""


def crash_before_publishing(table_name: str, version: int) -> AbstractContextManager:
    return _inject_crash(table_name, version, published=False)


def crash_after_publishing(table_name: str, version: int) -> AbstractContextManager:
    return _inject_crash(table_name, version, published=True)


def _inject_crash(
    table_name: str, version: int, published: bool
) -> AbstractContextManager:
    original_publish = Folder.publish_json

    def publish_or_crash(folder: Folder, name: str, content) -> None:
        is_target = folder.path.endswith(f"/{table_name}") and name.endswith(
            f"{version:08d}.json"
        )
        if published or not is_target:
            original_publish(folder, name, content)
        if is_target:
            raise SimulatedCrash

    return patch.object(Folder, "publish_json", publish_or_crash)
