"""Status logging for streaming queries."""

import logging
from collections.abc import Collection
from uuid import UUID

from pyspark.sql.streaming import StreamingQueryListener, listener

logger = logging.getLogger(__name__)


class QueryStatusLogger(StreamingQueryListener):
    """Logs status changes of the named queries: created, started, running, idle, ended, failed."""

    def __init__(self, names: Collection[str]) -> None:
        self._states = dict.fromkeys(names, "created")
        self._names: dict[UUID, str] = {}

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name in self._states:
            self._names[event.runId] = event.name
        self._move(event.runId, "started")

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        self._move(
            event.progress.runId, "running" if event.progress.numInputRows else "idle"
        )

    def onQueryIdle(self, event: listener.QueryIdleEvent) -> None:
        self._move(event.runId, "idle")

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        self._move(event.runId, "failed" if event.exception else "ended")

    def _move(self, run_id: UUID, state: str) -> None:
        name = self._names.get(run_id)
        if name and self._states[name] != state:
            level = logging.ERROR if state == "failed" else logging.INFO
            logger.log(level, "%s: %s -> %s", name, self._states[name], state)
            self._states[name] = state
