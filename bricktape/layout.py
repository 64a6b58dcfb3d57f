"""Directory layout for job outputs under a single root."""

from dataclasses import dataclass

from bricktape.storage import files


@dataclass(frozen=True)
class OutputFolder:
    root: str

    @property
    def staging(self) -> str:
        return files.join(self.root, "staging")

    @property
    def warehouse(self) -> str:
        return files.join(self.root, "warehouse")

    @property
    def history(self) -> str:
        """Quality history root, kept outside the warehouse so it persists across reloads."""
        return self.root

    @property
    def dashboard(self) -> str:
        return files.join(self.root, "dashboard")

    @property
    def refresh_progress(self) -> str:
        return files.join(self.root, "refresh_progress")
