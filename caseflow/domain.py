"""Domain constants for the case data: codes, dates and thresholds."""

from datetime import date


class CaseClass:
    """Case class codes from the national table of procedural classes."""

    GENERAL_CLAIM = 38
    BANKRUPTCY = 108
    CLAIM = 111
    OBJECTION = 114
    OUT_OF_COURT_RECOVERY = 128
    RECOVERY = 129
    APPEAL = 202
    URGENT_RELIEF = (12084, 12134)
    CREDITOR_INCIDENTS = (GENERAL_CLAIM, CLAIM, OBJECTION)


class MovementCode:
    """Movement type codes from the national table of movements."""

    FINAL_DISCHARGE = 22
    BANKRUPTCY_DECREE = 202
    EXTINCTION = 456
    SETTLEMENT_APPROVAL = 466
    ROUTINE_ORDER = 11010
    GRANT = 12444
    ENDINGS = (FINAL_DISCHARGE, EXTINCTION)
    APPEAL_ALLOWED = (237, 238)
    APPEAL_DENIED = (239,)


class GrantSource:
    """Labels for the source of the date on which processing was granted, most reliable first."""

    WORDING = "r9_despacho_textual"
    CODE = "tpu12444_deferimento"
    ROUTINE_ORDER = "proxy11010_expediente"


# Research scope: cases filed since 1995 under one of the insolvency subjects.
SCOPE_START = date(1995, 1, 1)
INSOLVENCY_SUBJECTS = (4992, 4993, 4994, 4995, 4996, 4997)

# Date range of the calendar dimension.
CALENDAR_START = date(1995, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Effective date of the current insolvency law, and the names of the current and former laws.
CURRENT_LAW_START = date(2005, 6, 9)
CURRENT_LAW = "Lei 11.101/2005"
FORMER_LAW = "Lei 7.661/1945"

# Last day of the observation period; the age of open cases is computed as of this date.
OBSERVATION_END = date(2026, 9, 1)

# Length in days of the statutory stay (protection from creditors).
LEGAL_STAY_DAYS = 180

# Inclusive range of days after filing in which a routine order is a proxy for an unrecorded grant.
ROUTINE_ORDER_WINDOW = (15, 180)

# An appeal within this many days after a grant or refusal is attributed to that decision.
APPEAL_WINDOW_DAYS = 90
