"""Where one deployment keeps its zones, archive, checkpoints and tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakeLayout:
    """Folder layout under one root.

    ``raw``: the raw zone (feeds of order lines); ``lines``: clean and
    rejected zones; ``repaired``: rejected lines that were mended; ``archive``: verbatim documents; ``fact``: fact-table
    files; ``reports``: ingest and failure reports; ``checkpoints``:
    streaming progress, one folder per stream.
    """

    root: str

    def _sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self._sub("raw")

    @property
    def lines(self) -> str:
        return self._sub("lines")

    @property
    def incremental_lines(self) -> str:
        return self._sub("lines_incremental")

    @property
    def repaired(self) -> str:
        return self._sub("lines_repaired")

    @property
    def archive(self) -> str:
        return self._sub("archive")

    @property
    def fact(self) -> str:
        return self._sub("fact/order_fact")

    @property
    def reports(self) -> str:
        return self._sub("reports")

    @property
    def checkpoints(self) -> str:
        return self._sub("checkpoints")

    @property
    def dashboard(self) -> str:
        return self._sub("dashboard")

    @property
    def profile(self) -> str:
        return self._sub("profile")

    def checkpoint(self, stream: str) -> str:
        return f"{self.checkpoints}/{stream}"

    def report(self, name: str) -> str:
        return f"{self.reports}/{name}"
