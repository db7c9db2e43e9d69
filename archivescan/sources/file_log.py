"""Which files a stream has taken: numbered entries in a folder, each listing the files of one batch."""

from __future__ import annotations

import json
import uuid

from archivescan.sources.storage import file_system


class FileLog:
    """Entries are written once, whole, and never changed. Known paths are held in memory, as Spark's own file streams do."""

    def __init__(self, folder: str):
        self.folder = folder
        self._known: set[str] | None = None
        self._last = 0

    def __getstate__(self):
        # Tasks get their files with their partition.
        return {"folder": self.folder, "_known": None, "_last": 0}

    def _entry(self, number: int) -> list:
        store, folder = file_system(self.folder)
        with store.open_input_stream(f"{folder}/{number:010d}.json") as file:
            return json.loads(file.read())

    def _load(self) -> None:
        from pyarrow import fs

        store, folder = file_system(self.folder)
        store.create_dir(folder, recursive=True)
        names = [entry.base_name for entry in store.get_file_info(fs.FileSelector(folder)) if not entry.base_name.startswith(".")]
        self._last = len(names)
        self._known = {path for number in range(1, self._last + 1) for path, _ in self._entry(number)[1]}

    def add(self, files: list[tuple[str, int]]) -> int:
        """Note those of the ``(path, size)`` files that are new, if any; returns the number of the last entry."""
        from pyarrow import fs

        if self._known is None:
            self._load()
        new = [file for file in files if file[0] not in self._known]
        if new:
            store, folder = file_system(self.folder)
            target = f"{folder}/{self._last + 1:010d}.json"
            if store.get_file_info(target).type != fs.FileType.NotFound:
                raise RuntimeError(f"another stream writes to the file log {self.folder}")
            draft = f"{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as file:
                file.write(json.dumps([len(self._known), new]).encode())
            store.move(draft, target)
            self._last += 1
            self._known.update(path for path, _ in new)
        return self._last

    def read(self, after: int, until: int) -> tuple[list[int], list[tuple[str, int]]]:
        """The files of the entries after one and up to another, with their numbers in the whole log."""
        numbers, files = [], []
        for number in range(after + 1, until + 1):
            first, entry = self._entry(number)
            numbers.extend(range(first, first + len(entry)))
            files.extend((path, size) for path, size in entry)
        return numbers, files
