"""Measure the elapsed time of job stages."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageTimes:
    """Records the duration of each completed stage in ``seconds``, in execution order."""

    def __init__(self) -> None:
        self.seconds: dict[str, float] = {}

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a block and log its duration."""
        start_time = time.monotonic()
        yield
        self.seconds[name] = time.monotonic() - start_time
        log.info("%s took %.1f s", name, self.seconds[name])
