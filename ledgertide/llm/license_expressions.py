"""Evaluating licence expressions such as `MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)`."""

import re
from collections.abc import Callable

_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:+-]*[a-z0-9+])?|\S")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# A WITH exception waives some obligations, so it moves the score this fraction of the way to 1.
_EXCEPTION_BONUS = 0.25


def to_postfix(line: str) -> list[str]:
    """Convert the expression at the start of a line to postfix with the shunting-yard algorithm.

    Parsing is case-insensitive, and stops when a complete expression is followed by a non-operator
    such as a comment terminator. Raises `ValueError` if there is no valid expression.
    """
    output = []
    operator_stack = []
    prev_token = ""
    is_complete = False
    for token in _TOKEN_PATTERN.findall(line.lower()):
        if not is_complete:
            if token == "(" and prev_token != "with":
                operator_stack.append(token)
            elif token[0].isalnum() and token not in _PRECEDENCE:
                output.append(token)
                is_complete = True
            else:
                raise ValueError(f"a licence is missing before {token!r}")
        elif token in _PRECEDENCE:
            if token == "with" and (
                prev_token == ")" or operator_stack[-1:] == ["with"]
            ):
                raise ValueError("an exception must follow a single licence")
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            is_complete = False
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                break
            operator_stack.pop()
        else:
            break
        prev_token = token
    if not is_complete or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    return output + operator_stack[::-1]


def evaluate_postfix(
    postfix: list[str], freedom: Callable[[str], float]
) -> tuple[float, set[str]]:
    """Return an expression's permissiveness score and its license IDs, excluding exception IDs.

    OR offers a choice, so it takes the higher score. AND requires both, so it takes the lower.
    """
    scores, license_ids = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], ""], strict=True):
        if token == "with":
            scores[-1] += _EXCEPTION_BONUS * (1 - scores[-1])
        elif token in _PRECEDENCE:
            scores.append((max if token == "or" else min)(scores.pop(), scores.pop()))
        elif next_token != "with":
            scores.append(freedom(token))
            license_ids.add(token)
    return scores[0], license_ids
