"""Rank listed companies by their fundamentals, across the market and against their peers, on Spark."""

from peerscreen.operators.screens import run_screens
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    ScreenSpec,
    Strategies,
    Strategy,
)
from peerscreen.plans.config import ReportNames, RunConfig
from peerscreen.plans.exports import ReportFolder
from peerscreen.plans.screening import run_screening
from peerscreen.runtime import build_session

__all__ = [
    "BUILT_IN",
    "DEFAULT_SCREENS",
    "ReportFolder",
    "ReportNames",
    "RunConfig",
    "ScreenSpec",
    "Strategies",
    "Strategy",
    "build_session",
    "run_screening",
    "run_screens",
]
