"""Default run dates for the named queries and shared inputs for the score reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from leadrank.domain import DateRange
from leadrank.operators.staging import get_highest_scores, stage_scores, with_outcomes
from leadrank.sources.inputs import Inputs

RUN_DATE = date(2024, 1, 30)
RUN_DATES = DateRange(date(2024, 1, 21), RUN_DATE)


def get_daily_scores(inputs: Inputs, run_date: date) -> DataFrame:
    """Return each lead's highest valid ``score`` for the run date."""
    return get_highest_scores(stage_scores(inputs.predictions, run_date), by=())


def get_labelled_scores(inputs: Inputs, run_date: date) -> DataFrame:
    """Return the run date's scores with their conversion labels, dropping unlabelled leads."""
    return with_outcomes(get_daily_scores(inputs, run_date), inputs.leads)
