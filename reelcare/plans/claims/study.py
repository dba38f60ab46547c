"""Configuration shared by all claims jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Sentinel used in a profile when a lookup has no match.
NO_MATCH = "-"
# Opt-in sheet value for a plan that pays for obesity drugs.
OPTED_IN = "OPT-IN"
# Sentinel used by the feeds for an unknown service date.
PLACEHOLDER_DATE = dt.date(1900, 1, 1)


@dataclass(frozen=True)
class StudyConfig:
    """Feed, brand and date settings for a study of access to an obesity drug.

    :ivar anchor_feed: the feed whose latest service date ends the claims window.
    :ivar window_days: the lookback from the end of the claims window, in days.
    :ivar pharmacy_feeds: the feeds that contain drug fills.
    :ivar medical_feeds: the feeds that contain diagnoses and procedures.
    :ivar plans_since: the earliest service date used to infer a patient's plan.
    :ivar plan_source: the plan table for recorded plans, and the default for feeds.
    :ivar feed_plan_sources: per-feed overrides of ``plan_source``.
    :ivar focus_brand: the injectable under study.
    :ivar rival_brand: the comparator injectable.
    :ivar injectables: all injectable brands in the obesity market.
    :ivar forced_opt_ins: values by plan id that override the opt-in sheet.
    :ivar id_width: the width to which the patient registry pads its ids.
    :ivar null_lives_highest: whether a benefit group of unknown size ranks highest when selecting
        its plan's status.
    """

    anchor_feed: str = "pharmacy_a"
    window_days: int = 730
    pharmacy_feeds: Sequence[str] = ("pharmacy_a", "pharmacy_b")
    medical_feeds: Sequence[str] = ("medical_a", "medical_b")
    plans_since: dt.date = dt.date(2022, 1, 1)
    plan_source: str = "plans_a"
    feed_plan_sources: Mapping[str, str] = field(
        default_factory=lambda: {"medical_b": "plans_b"}
    )
    focus_brand: str = "QUORVA"
    rival_brand: str = "WEMBRAL"
    injectables: Sequence[str] = ("QUORVA", "WEMBRAL", "SKELDOR")
    forced_opt_ins: Mapping[str, str] = field(
        default_factory=lambda: {"0004200001": OPTED_IN}
    )
    id_width: int = 15
    null_lives_highest: bool = False


DEFAULT_STUDY = StudyConfig()
