"""Parsing and evaluation of license expressions.

Example: ``mit OR (gpl-2 WITH classpath-exception-2 AND bsd-3-clause)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

# License families by category, ordered from least to most restrictive.
LICENSE_CATEGORIES = {
    "public-domain": ("0bsd", "cc0", "public-domain", "unlicense"),
    "permissive": (
        "apache",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "odc-by",
        "python",
        "zlib",
    ),
    "weak-copyleft": ("cddl", "epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    "restricted": ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    "unknown": (),
    "proprietary": ("all-rights-reserved",),
}
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
SYNTAX = {*PRECEDENCE, "(", ")"}

# Exceptions that allow linking to a copyleft work without inheriting its license.
_LINKING_EXCEPTIONS = ("bison", "classpath", "font", "gcc", "linux-syscall", "llvm")
_STRICTNESS = list(LICENSE_CATEGORIES)
_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in LICENSE_CATEGORIES.items()
    for family in families
}
_FAMILY_PATTERN = re.compile(
    f"(?:{'|'.join(sorted(_CATEGORY_BY_FAMILY, key=len, reverse=True))})(?![^-])"
)


class MalformedExpression(ValueError):
    """Raised when tokens do not form a valid license expression."""


def label_of(identifier: str) -> str:
    """The short lower-case form of an SPDX identifier: ``GPL-3.0-or-later`` gives ``gpl-3``."""
    label = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier.lower())
    return re.sub(r"-\d(\.\d)?$", "", label) if label.startswith("cc") else label


def get_license_category(label: str) -> str:
    """Return the category of a license label, using the longest matching family prefix."""
    family_match = _FAMILY_PATTERN.match(label)
    return _CATEGORY_BY_FAMILY[family_match[0]] if family_match else "unknown"


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix notation using the shunting-yard algorithm."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand != (token == "(" or token not in SYNTAX):
            raise MalformedExpression(f"{token} is out of place")
        if token == "(":
            operator_stack.append(token)
        elif token in SYNTAX:
            while operator_stack and PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise MalformedExpression("a bracket is closed that was never opened")
        else:
            output.append(token)
        expects_operand = token in SYNTAX and token != ")"
    if expects_operand or "(" in operator_stack:
        raise MalformedExpression("the expression stops short")
    return output + operator_stack[::-1]


def evaluate(postfix: Sequence[str]) -> str:
    """Return the least restrictive license category that the expression allows.

    ``OR`` takes the less restrictive operand and ``AND`` the more restrictive one. ``WITH`` a
    linking exception relaxes copyleft to weak copyleft; other exceptions have no effect.
    """
    stack = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append((get_license_category(token), token))
            continue
        (right, exception), (left, _) = stack.pop(), stack.pop()
        if token == "WITH":
            exception_applies = left == "copyleft" and exception.startswith(
                _LINKING_EXCEPTIONS
            )
            category = "weak-copyleft" if exception_applies else left
        else:
            category = (min if token == "OR" else max)(
                left, right, key=_STRICTNESS.index
            )
        stack.append((category, ""))
    return stack[0][0]
