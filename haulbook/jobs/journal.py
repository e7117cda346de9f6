"""A checkpoint journal for jobs that update several tables in stages and must resume after an interruption.

After each stage, a small checkpoint file records the versions of all five tables. A rerun skips checkpointed stages
and can still read the snapshot taken after each one.
"""

import json
from collections.abc import Callable, Collection

from haulbook.sources.database import Database, Snapshot
from haulbook.sources.paths import SharedPath
from haulbook.sources.schemas import BILLING_TABLES, TableSpec
from haulbook.sources.scratch import scratch_scope
from haulbook.sources.stored import ConcurrentWriteError


class Journal:
    """Stage checkpoints stored in `folder`, starting with an `opening` snapshot of the database taken on first use.

    `subject` identifies the job. A job with a different subject is rejected, as its stages would be wrongly skipped.
    """

    def __init__(self, database: Database, folder: str, subject: str):
        self._database, self._folder = database, folder
        self._subject = (
            f"{subject} on {SharedPath(database.spark, database.folder).uri}"
        )
        self.states: dict[str, Snapshot] = {}
        self.opening = self.run("opening", BILLING_TABLES, lambda: None)

    @property
    def latest(self) -> Snapshot:
        return next(reversed(self.states.values()))

    def run(
        self,
        stage: str,
        target_tables: Collection[TableSpec],
        action: Callable[[], object],
    ) -> Snapshot:
        """Run `action` unless the stage is already checkpointed, and return the snapshot taken after it.

        A job can fail between the action and its checkpoint, so the action must be idempotent. A change to a table
        outside `target_tables` means another job wrote to it, and raises `ConcurrentWriteError`.
        """
        checkpoint_path = SharedPath(
            self._database.spark, f"{self._folder}/{len(self.states)}-{stage}.json"
        )
        if not checkpoint_path.exists():
            self._undisturbed(target_tables)
            with scratch_scope():
                action()
            checkpoint_path.create_text(
                json.dumps(
                    {
                        "subject": self._subject,
                        "versions": self._undisturbed(target_tables).versions,
                    }
                )
            )
        checkpoint = json.loads(checkpoint_path.read_text())
        if checkpoint["subject"] != self._subject:
            raise ValueError(
                f"{self._folder} is the journal of {checkpoint['subject']}. Give this job a new folder."
            )
        self.states[stage] = Snapshot(
            self._database.spark, self._database.folder, checkpoint["versions"]
        )
        return self.latest

    def _undisturbed(self, target_tables: Collection[TableSpec]) -> Snapshot:
        current = self._database.snapshot()
        for spec in BILLING_TABLES:
            if spec not in target_tables and current.version_of(
                spec
            ) != self.latest.version_of(spec):
                raise ConcurrentWriteError(
                    f"{spec.name} changed during {self._subject}. Start over in a new folder."
                )
        return current
