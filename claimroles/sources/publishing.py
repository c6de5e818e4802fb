"""Atomic publishing, so that an interrupted job leaves the current output unchanged.

Spark's overwrite mode deletes the old data before writing the new. Here a job instead writes to a
new subfolder and commits it with a small, numbered manifest file; readers use the manifest with
the highest number. Nothing is moved or deleted, so this is also safe on object stores and for
concurrent readers.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import SparkSession

from claimroles.errors import ConcurrentWriteError, SettingError
from claimroles.sources.files import Folder


@dataclass(frozen=True)
class Version:
    """Manifest of one published version. Version 0 has no subfolders and means no data."""

    number: int = 0
    subfolders: Sequence[str] = ()
    run: str | None = None
    """ID of the run that published this version, so a restart of that run can skip the step."""
    kind: str | None = None
    """Output type, such as roles. Only output of the same kind may overwrite it."""
    content: str | None = None
    """Description of the data. Only a job that produces the same content may partially update it."""
    copies: int = 1
    """In a keyed table, how many leading subfolders are base snapshots; the rest are change sets."""
    buckets: int = 1
    held: Mapping[str, Sequence[int]] = field(default_factory=dict)
    """In a bucketed table, the active buckets of each subfolder."""


class Publication:
    """A folder whose contents are replaced atomically."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        afterwards: Callable[[], None] = lambda: None,
    ):
        """``afterwards`` is a callback invoked after each version that this job publishes."""
        self.folder = Folder(spark, location)
        self._afterwards = afterwards
        self._versions = Folder(spark, self.folder / "_versions")

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a listing."""
        number, stride = 0, 1
        while _format_version_filename(number + stride) in self._versions:
            number, stride = number + stride, 2 * stride
        while stride := stride // 2:
            number += (
                stride
                if _format_version_filename(number + stride) in self._versions
                else 0
            )
        if not number:
            return Version()
        return Version(
            **json.loads(self._versions.read_text(_format_version_filename(number)))
        )

    def version_to_replace(self, kind: str) -> Version:
        """Return the latest version, raising ``SettingError`` if its output kind differs."""
        version = self.current()
        if version.kind not in (None, kind):
            raise SettingError(
                f"{self.folder.location} holds {version.kind}, not {kind}"
            )
        return version

    def new_subfolder(self, base_version: Version) -> str:
        """Generate a unique subfolder name for the next version's data."""
        return f"v{base_version.number + 1:06d}-{uuid4().hex[:12]}"

    def unused_subfolders(self) -> list[str]:
        """List subfolders from old versions and interrupted jobs that the latest version does not use.

        Subfolders that a running job may still publish are excluded.
        """
        version = self.current()
        matches = filter(
            None, (re.match(r"v(\d+)-", name) for name in self.folder.names())
        )
        candidates = {
            match.string for match in matches if int(match[1]) <= version.number
        }
        return sorted(candidates.difference(version.subfolders))

    def publish(self, base_version: Version, state: Version) -> Version:
        """Commit fully written subfolders, failing if ``base_version`` is no longer the latest."""
        version = replace(
            state, number=base_version.number + 1, subfolders=list(state.subfolders)
        )
        if not self._versions.create_text(
            _format_version_filename(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"another job has written to {self.folder.location}"
            )
        self._afterwards()
        return version


def _format_version_filename(number: int) -> str:
    return f"{number:012d}.json"
