"""Regex rules for detecting secrets in plaintext or decoded content."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Attributes:
        pattern: A regular expression over bytes, using syntax supported by both Python and RE2.
        min_length: Minimum length, checked after finding non-overlapping matches left to right.
        measured: The capture group that ``min_length`` applies to. The full match is always the
            span reported.
    """

    kind: str
    pattern: str
    min_length: int = 1
    measured: int = 0

    def spans(self, content: bytes) -> Iterator[tuple[int, int]]:
        """Yield the byte span of each secret that matches this rule."""
        for match in self._compiled.finditer(content):
            if match.end(self.measured) - match.start(self.measured) >= self.min_length:
                yield match.span()

    @cached_property
    def _compiled(self) -> re.Pattern[bytes]:
        return re.compile(self.pattern.encode())


# Assignments to credential-like names, AWS access key IDs and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        measured=1,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# PEM private keys (possibly truncated), credentials in URLs and HTTP Authorization headers.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*KEY-----)?",
    ),
    Rule("url_login", r"://[A-Za-z0-9._~%+-]+:[A-Za-z0-9._~%+!$&*=-]+@"),
    Rule(
        "authorization",
        r"(?i:authorization: *(?:bearer|basic)) +[A-Za-z0-9+/_.~=-]{12,}",
    ),
)

# Tokens with a documented provider prefix, and signed JSON Web Tokens (JWTs).
TOKEN_RULES = (
    Rule("github_token", "gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("gitlab_token", "glpat-[A-Za-z0-9_-]{20,}"),
    Rule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    Rule("slack_token", "xox[abprs]-[0-9][A-Za-z0-9-]{10,}"),
    Rule("stripe_key", "[rs]k_live_[A-Za-z0-9]{20,}"),
    # The payload and signature are optional so that a long non-JWT string is consumed in one match.
    Rule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]{8,}(?:\.eyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]+))?",
        min_length=16,
        measured=1,
    ),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES, *TOKEN_RULES)
