"""Licence detection rules, loaded from ``license_rules.txt``."""

import re
from dataclasses import dataclass
from importlib import resources

# Rule priority by section. More specific evidence has a higher priority.
PRIORITIES = {"base": 1, "name": 1, "variant": 2, "wording": 3, "tag": 4}

_PHRASES = {
    "license": "licen[cs]e",
    "licensed": "licen[cs]ed",
    "v": "(?:version |ver |v ?)?",
    "published": "(?:[al]?gpl )?(?:as published by the free software foundation )?(?:either )?",
    "later": "(?: 0)?(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "noncommercial": "non ?commercial",
    "noderivatives": "no ?deriv(?:s|atives|ative works)",
    "spdx": "<spdx> license identifier",
}
_PHRASE = re.compile(r"\{([a-z]+)\}")
_KEYWORD = re.compile(r"<(\w+)>")


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. ``pattern`` runs only on texts containing all ``keywords`` and must match whole words."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    is_base: bool = False


def standard_rules() -> list[LicenseRule]:
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def parse_rules(text: str) -> list[LicenseRule]:
    """Parse rules in the ``license_rules.txt`` format, preserving their order."""
    rules, section = [], "name"
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            section = line.strip("[]")
        elif line and not line.startswith("#"):
            label, rule_text = line.split(maxsplit=1)
            rule_text = _PHRASE.sub(lambda match: _PHRASES[match[1]], rule_text)
            if not (keywords := tuple(_KEYWORD.findall(rule_text))):
                raise ValueError(f"this rule marks no keyword: {line}")
            pattern = _KEYWORD.sub(r"\1", rule_text)
            rules.append(
                LicenseRule(
                    label,
                    pattern,
                    keywords,
                    PRIORITIES[section],
                    is_base=section == "base",
                )
            )
    return rules
