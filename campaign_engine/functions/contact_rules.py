"""Suppression rules that identify customers who must never be contacted."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from campaign_engine.functions.sql import any_of, literal, is_in

IS_DECEASED = "(deceased_flag = 'Y')"

# Fields required for mailing, and the placeholder values entered when they are unknown.
REQUIRED_TEXT = ("first_name", "last_name", "address", "city")
REQUIRED_CODES = ("state_abbrev", "zip5")
PLACEHOLDERS = ("", ".")


@dataclass(frozen=True)
class SuppressionRules:
    """Codes and thresholds used to build the suppression list."""

    # The company's own addresses and staff email domains; set these for your business.
    company_addresses: tuple[str, ...] = ("12 HEAD OFFICE WAY", "9 DEPOT RD")
    company_domains: tuple[str, ...] = ("corp.example", "depot.example")
    # Deliverability codes of commercial and unverified high-rise addresses.
    undeliverable_codes: tuple[str, ...] = ("C", "H")
    # Military postal regions, territories and Hawaii.
    excluded_states: tuple[str, ...] = ("AE", "AP", "AS", "VI", "PR", "GU", "HI")
    # Military and diplomatic post offices.
    military_cities: tuple[str, ...] = ("APO", "FPO", "DPO")
    home_country: str = "USA"
    max_per_address: int = 3

    def address_rules(self) -> dict[str, str]:
        """Map each reason a contact record is unmailable to its SQL predicate.

        Nulls trigger no rule, except for `missing_field` on the required fields.
        """
        null_checks = [f"{field} IS NULL" for field in REQUIRED_TEXT + REQUIRED_CODES]
        blank_checks = [
            is_in(f"trim({field})", PLACEHOLDERS) for field in REQUIRED_TEXT
        ]
        return {
            "nixie": "nixie_flag = 'X'",
            "not_mailable": "mailable_flag != 'Y'",
            "deliverability": is_in(
                "address_deliverability_code", self.undeliverable_codes
            ),
            "excluded_state": is_in("state_abbrev", self.excluded_states),
            "foreign": f"country != {literal(self.home_country)}",
            "military": is_in("city", self.military_cities),
            "company_address": _contains_any("address", self.company_addresses),
            "missing_field": any_of(null_checks + blank_checks),
        }

    def is_invalid_address(self) -> str:
        return any_of(self.address_rules().values())

    def is_internal_order(self) -> str:
        return _contains_any(
            "email_address", (f"@{domain}" for domain in self.company_domains)
        )


def _contains_any(column: str, substrings: Iterable[str]) -> str:
    """Return a case-insensitive predicate for `column` containing any of the literal substrings."""
    pattern = "|".join(map(re.escape, substrings))
    return f"({column} RLIKE {literal('(?iu)' + pattern)})" if pattern else "FALSE"
