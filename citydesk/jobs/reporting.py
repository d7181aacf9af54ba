"""Logging helpers for job reports."""

import logging
from typing import TypeVar

log = logging.getLogger("citydesk")

Report = TypeVar("Report")


def reported(report: Report) -> Report:
    """Log a job report and return it unchanged."""
    log.info("%s", report)
    return report
