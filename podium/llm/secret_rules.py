"""Regex rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the ``lead`` prefix followed by ``secret``, both Java regexes without capturing groups.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than ``min_length`` characters are then
    dropped. Optional ``markers`` act as a prefilter: every match must contain one, and texts with none are skipped.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    markers: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})({self.secret})"

    @property
    def version(self) -> int:
        """Hash of the full rule definition, so any change invalidates cached findings."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
        markers=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", markers=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:\s+[A-Za-z-]+: [^\n]*){0,5}(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{1,40}-----|[A-Za-z0-9+/=\r\n]*)",
        markers=("PRIVATE KEY",),
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", markers=(".eyJ",)
    ),
    SecretRule(
        "url_password",
        r"[^\s:/@]{3,}+(?=@[\w\[])",
        lead=r"://[^\s:/@]*+:",
        markers=("://",),
    ),
    SecretRule("bearer", r"[\w.~+/-]{20,}=*", lead=r"\bBearer ", markers=("Bearer ",)),
    SecretRule(
        "basic_auth",
        r"[A-Za-z0-9+/]{8,}=*",
        lead=r"(?i:authorization): Basic ",
        markers=(": Basic ",),
    ),
    SecretRule(
        "github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", markers=("_",)
    ),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}", markers=("glpat-",)),
    SecretRule("slack", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}", markers=("xox",)),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", markers=("_live_",)),
    SecretRule("google", r"\bAIza[\w-]{35,}", markers=("AIza",)),
)
