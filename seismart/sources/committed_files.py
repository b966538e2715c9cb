"""Files that many tasks write and that appear only once all of them are whole.

Each task writes under a hidden folder of its write. When every task is done,
Spark's driver gives the files their names in one go; a file of the same name is
replaced as a whole. If a task is repeated, only the files of the attempt that
counts are named, and a write that stops leaves everything as it was.

Folders are plain paths or URIs that pyarrow can open, such as ``file:``,
``hdfs:``, ``s3:``, ``s3a:``, ``gs:`` and ``abfs:``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyarrow import NativeFile, fs
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there."""
    return fs.FileSystem.from_uri("s3://" + uri[6:] if uri.startswith("s3a://") else uri)


@dataclass
class WrittenFiles(WriterCommitMessage):
    """What one task has written: (name while pending, final name below the folder) of each file."""

    files: list[tuple[str, str]] = field(default_factory=list)


class CommittedFilesWriter(DataSourceArrowWriter):
    """Base of writers; a subclass implements ``write`` and gets its files from ``create``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.pending = f"_pending-{uuid.uuid4().hex}"

    def create(self, written: WrittenFiles, name: str) -> NativeFile:
        """A new file, to be called ``name`` below the folder once the whole write is done."""
        system, root = open_folder(self.folder)
        system.create_dir(f"{root}/{self.pending}", recursive=True)
        written.files.append((uuid.uuid4().hex, name))
        return system.open_output_stream(f"{root}/{self.pending}/{written.files[-1][0]}", compression=None)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, root = open_folder(self.folder)
        files = [f for m in messages if m for f in m.files]
        for folder in sorted({name.rpartition("/")[0] for _, name in files}):
            system.create_dir(f"{root}/{folder}".rstrip("/"), recursive=True)
        for pending, name in files:
            system.move(f"{root}/{self.pending}/{pending}", f"{root}/{name}")
        self._drop_pending()

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        self._drop_pending()

    def _drop_pending(self) -> None:
        """Remove this write's own hidden folder with what attempts that do not count left there."""
        system, root = open_folder(self.folder)
        if system.get_file_info(f"{root}/{self.pending}").type == fs.FileType.Directory:
            system.delete_dir(f"{root}/{self.pending}")
