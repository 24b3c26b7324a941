"""Site constants, kept in frozen dataclasses so every job gets them as one argument."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Open-ended validity: the ledger marks the current row of a dated dimension
# with this end date. Rows ending on or after it are treated as open.
OPEN_END_DATE = dt.date(4712, 12, 31)

# The business calendar marks a still-open operating day with this real date.
OPEN_DAY_MARK = dt.date(4012, 12, 31)


@dataclass(frozen=True)
class BlockConfig:
    """Values stamped on every block a collection order creates."""

    initiator: str = "FNS"
    reason: str = "PENALTY"
    block_type: str = "E"
    prc_add: int = 100
    position: int = 3
    reserve_number: str = "0"
    new_state: str = "N"
    closed_state: str = "T"
    payee_priority: int = 3
    open_end: dt.date = OPEN_END_DATE
    # Tag of the message line holding the payer's account number.
    payer_account_tag: str = "НомСчПл"


@dataclass(frozen=True)
class ExportConfig:
    """Constants of the export: file naming, branches, correction accounts, thresholds."""

    file_prefix: str = "CFT"
    head_office: str = "382"
    # The branch whose files go to the fallback directory, and that directory.
    alias_branch: str = "185746585"
    fallback_dir: str = "5004115"
    # Settings key of the head office in branch-scoped settings.
    head_office_key: str = "M"
    suppressed_batch: str = "99999"
    national_currency: str = "810"
    # Correction accounts of internal documents, by recipient currency: 810, 840, other.
    correction_acc_810: str = "47423810600009020012"
    correction_acc_840: str = "47423840900009020012"
    correction_acc_other: str = "47423978500009020012"
    # The bank's own name; a party carrying it is not printed on internal documents.
    own_bank_name: str | None = None
    internal_party_threshold: str = "15000"
    new_recipient_threshold: str = "100000"
    history_days: int = 365
    purpose_max_chars: int = 254
    purpose_line_chars: int = 80
    registry_max_chars: int = 4000
    tag_width: int = 10
    placeholder_account: str = "77777777777777777777"
    # Currencies with their own exchange-result settings; others count as national.
    fx_setting_currencies: tuple[str, ...] = ("810", "840", "978", "756", "826")
    held_status: str = "1"
    exported_status: str = "2"
    paired_status: str = "3"
    open_day_mark: dt.date = OPEN_DAY_MARK
    payer_hold_class: str = "30233"
    # What a branch that the branch list lacks gets.
    default_branch_account: str | None = None
    default_branch_name: str = "000"


DEFAULT_BLOCKS = BlockConfig()
DEFAULT_EXPORT = ExportConfig()
