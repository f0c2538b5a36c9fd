"""The experiment's fixed facts: its pages, its period, its arms and its measures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The five pages of the web process in order, with the names each one takes in
# the outputs: hit counts, cumulative flags, funnel labels, and the columns of a
# strict path (label and rank of the matched hit).
STEPS = ("start", "step_1", "step_2", "step_3", "confirm")
COUNT_COLS = ("p1_start", "p2_step1", "p3_step2", "p4_step3", "pg5_confirm")
FLAG_COLS = (
    "cmpltd_p1_start",
    "cmpltd_p2_step1",
    "cmpltd_p3_step2",
    "cmpltd_p4_step3",
    "cmpltd_pg5_confirm",
)
PG_LABELS = ("1-start", "2-step1", "3-step2", "4-step3", "5-confirm")
PATH_PG_COLS = ("start_pg", "step1_pg", "step2_pg", "step3_pg", "confirm_pg")
PATH_RANK_COLS = ("visit_rank", "visit_rank_pg2", "visit_rank_pg3", "visit_rank_pg4", "visit_rank_pg5")

# Identity of a visit, and the client attributes carried through the funnel.
KEYS = ("client_id", "visitor_id", "visit_id")
PROFILE8 = (
    "clnt_tenure_yr",
    "clnt_tenure_mnth",
    "clnt_age",
    "gendr",
    "num_accts",
    "bal",
    "calls_6_mnth",
    "logons_6_mnth",
)
MEASURES6 = ("clnt_tenure_yr", "clnt_age", "num_accts", "bal", "calls_6_mnth", "logons_6_mnth")
INTEGRAL_MEASURES = ("clnt_tenure_yr", "num_accts", "calls_6_mnth", "logons_6_mnth")


@dataclass(frozen=True)
class FunnelSpec:
    """What a readout measures.

    The defaults describe the redesign experiment: five pages, a Control and a
    Test arm, and a period of 2017-03-15 to 2017-04-30 inclusive.
    """

    steps: tuple[str, ...] = STEPS
    period_start: date = date(2017, 3, 15)
    period_end: date = date(2017, 4, 30)
    arms: tuple[str, ...] = ("Control", "Test")
    control_arm: str = "Control"
    test_arm: str = "Test"
    # Seconds of inactivity after which an inferred session ends.
    session_gap_s: int = 1800

    def __post_init__(self) -> None:
        if len(self.steps) != len(STEPS):
            raise ValueError(f"a funnel has {len(STEPS)} steps, got {len(self.steps)}")
        if self.period_end < self.period_start:
            raise ValueError("period_end is before period_start")


DEFAULT_SPEC = FunnelSpec()
