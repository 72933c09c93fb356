"""Business rules and report parameters, kept out of the query code.

Every value a deployment may change (segment rules, region names, bucket
edges, window lengths, health thresholds, standard report dates) lives here
as a frozen dataclass, so a report is a pure function of its tables and
these parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class SegmentRules:
    """How an employer's group account and sector map to a segment.

    A company whose account is the pension group, missing, or absent from
    the accounts table is ``pension``; accounts in ``group_accounts`` are
    ``group``; otherwise the company's sector decides.
    """

    pension_account: int = 1
    group_accounts: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)
    default_sector: str = "private"
    public_sector: str = "public"
    unlinked: str = "unlinked"
    known_segments: tuple[str, ...] = ("public", "private", "group", "pension")


# Brazilian state codes by region, and the label for anything else.
REGION_STATES: dict[str, tuple[str, ...]] = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
UNKNOWN_REGION = "Outra/Não Identificada"


@dataclass(frozen=True)
class Buckets:
    """Ordered bucket edges with their labels.

    ``closed_upper`` True means a value equal to an edge falls in that
    edge's bucket (``<=``); False means it falls in the next one (``<``).
    Values above every edge, and NULL, fall in the last label.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed_upper: bool


# Paid advances per user in a rolling year.
FREQUENCY_BUCKETS = Buckets((1, 3, 6, 12), ("1", "2-3", "4-6", "7-12", "13+"), True)
# Advance amounts.
VALUE_BUCKETS = Buckets(
    (200, 500, 1000, 2000, 5000),
    ("<200", "200-499", "500-999", "1000-1999", "2000-4999", "5000+"),
    False,
)
# Days since a user's last paid advance.
RECENCY_BUCKETS = Buckets(
    (30, 60, 90, 180, 365), ("0-30", "31-60", "61-90", "91-180", "181-365", "366+"), True
)

#: Status of an advance that was paid out; case matters.
PAID_STATUS = "FINISH"
PAYOUT_DESTINATIONS: tuple[str, ...] = ("WALLETS", "PIX", "BENEFITS", "INSS_CARD")


@dataclass(frozen=True)
class CampaignRules:
    """Which messages belong to the product's campaigns."""

    tag_token: int = 7
    product_tag: str = "advance"
    excluded_word: str = "tutorial"
    conversion_window: timedelta = timedelta(hours=24)
    lookback_window: timedelta = timedelta(days=7)
    calendar_days: int = 30
    fallback_limit: int = 50
    top_paths: int = 30


@dataclass(frozen=True)
class HealthRules:
    """Freshness thresholds and the tables the monitor watches."""

    ok_hours: int = 26
    warn_hours: int = 72
    timed_tables: tuple[tuple[str, str], ...] = (
        ("members", "updated_at"),
        ("companies", "updated_at"),
        ("accounts", "updated_at"),
        ("credit_limits", "updated_at"),
        ("advances", "created_at"),
        ("touches", "sent_at"),
    )
    monitor_tables: tuple[tuple[str, str], ...] = (
        ("members", "updated_at"),
        ("companies", "updated_at"),
        ("accounts", "updated_at"),
        ("credit_limits", "updated_at"),
    )
    static_tables: tuple[str, ...] = ("app_users", "prices", "companies", "accounts")
    monitor_static_tables: tuple[str, ...] = ("app_users", "prices")
    gap_tables: tuple[tuple[str, str], ...] = (
        ("advances", "created_at"),
        ("touches", "sent_at"),
        ("members", "updated_at"),
        ("credit_limits", "updated_at"),
    )
    gap_days: int = 7
    # Tables that record when each row landed: (table, event time column).
    loaded_tables: tuple[tuple[str, str], ...] = (("advances", "created_at"), ("touches", "sent_at"))


@dataclass(frozen=True)
class ReportDates:
    """The standard dates the scheduled reports are computed for.

    Reports never read the clock: every job takes its as-of date from here
    (or from the caller), so a rerun reproduces the published numbers.
    """

    as_of: date = date(2026, 6, 20)
    usage_as_of: date = date(2026, 6, 28)
    attribution_start: date = date(2026, 1, 1)
    monitor_now: datetime = datetime(2026, 7, 1, 8, 0)
    gap_day: date = date(2026, 6, 30)
    openings_days: int = 150
    snapshot_lag_days: int = 7
    history_months: int = 12
    destination_months: int = 13
    excluded_accounts: tuple[int, ...] = (2, 3)
    destination: str = "PIX"
    campaign_start: date | None = date(2025, 1, 1)
    multi_activities: int = 5
    top_employers: int = 4
    trend_months: int = 6
    # People are counted for spans that end on each of these days.
    counts_from: date = date(2025, 1, 1)
    counts_to: date = date(2026, 6, 30)
    count_spans: tuple[int, ...] = (1, 7, 30, 90)
    # The month whose advances are predicted starts here.
    propensity_as_of: date = date(2026, 6, 1)
    # Each employer's month is projected from what is known when this day begins.
    projection_as_of: date = date(2026, 5, 21)
    # Debts are judged after the payroll of this month.
    last_payroll: date = date(2026, 6, 1)
    # Rows landed from here on are late for the stored attribution.
    late_from: datetime = datetime(2026, 6, 1)


@dataclass(frozen=True)
class Settings:
    segments: SegmentRules = field(default_factory=SegmentRules)
    campaign: CampaignRules = field(default_factory=CampaignRules)
    health: HealthRules = field(default_factory=HealthRules)
    dates: ReportDates = field(default_factory=ReportDates)
    # Largest dimension (in rows) that joins are allowed to broadcast.
    broadcast_max_rows: int = 2_000_000
    # Display names for employers: (upper-cased company name, label) pairs,
    # matched exactly with accents kept. Empty: the upper-cased name is the label.
    employer_aliases: tuple[tuple[str, str], ...] = ()


DEFAULT = Settings()
