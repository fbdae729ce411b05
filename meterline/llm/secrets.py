"""Find secrets in text: known formats, and literals assigned to sensitive names.

Three patterns find secrets by their form. Beside them, source and configuration syntax is
read as pairs of a name and a value; a value is a literal or another name, whose literal is
then passed on, so ``k = "..."; client.auth_token = k`` reports the literal of ``k``. A
literal is reported if the names it reaches and its own make-up score high enough together.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")
BASE_KINDS = KINDS[:3]
SPANS = "array<struct<kind string, start int, end int>>"

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_PAIR = re.compile(
    r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'\]]*+[\x20\t]*+(?::[\x20\t]*+[A-Za-z_][\w.]*+[\x20\t]*+(?==))?(?::=|=>|[:=])(?!=)[\x20\t]*+"""
    r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"',;(){}\[\]]++))""",
    re.ASCII,
)
_NAME = re.compile(r"[A-Za-z_$][\w$.]*", re.ASCII)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: How strongly a part of a name says that its value is secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.5, "access": 0.4, "signing": 0.5,
    "encryption": 0.5, "api": 0.4, "key": 0.4,
}
#: Placeholders and references, matched against whole literals.
_HARMLESS = re.compile(r"(?i)<.*>|\$\{.*\}|\{\{.*\}\}|%\(.*\)s|x+|(?:your|my|the|an?|some)[_-].*|(?:example|sample|changeme|placeholder)(?:[_.-].*)?|.*[_.-](?:example|placeholder|here)")
#: Names of fields and labels, as in ``password_field = "confirmpassword"``.
_LABEL = re.compile(r"(?i)passw|secret|token|credential|auth|key|user|login|field|label")
_LEAST_SCORE = 1.2


def _name_score(name: str) -> float:
    return min(1.0, sum(_SENSITIVE.get(p.lower(), 0) for p in _PARTS.findall(name)))


def _literal_score(literal: str, quoted: bool) -> float:
    """0 for words, paths and placeholders, up to 1 for long strings of mixed characters.

    A long quoted string of one kind of character scores just enough for the most sensitive names.
    """
    if len(literal) < 8 or re.search(r"\s", literal) or _HARMLESS.fullmatch(literal) or "://" in literal:
        return 0.0
    classes = sum(bool(re.search(c, literal)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    if classes > 1:
        return min(1.0, bits / 4)
    return _LEAST_SCORE - 1 if quoted and len(literal) >= 12 and bits >= 3 and not _LABEL.search(literal) else 0.0


def _named_literals(text: str) -> set[tuple[int, int]]:
    constants: dict[str, tuple[int, int, float]] = {}
    found = set()
    for m in _PAIR.finditer(text):
        name, group = m[1], m.lastindex
        start, end = m.span(group)
        if group == 4 and _NAME.fullmatch(m[4]) and m[4] in constants:
            start, end, worth = constants[m[4]]
        else:
            worth = _literal_score(text[start:end], quoted=group != 4)
        constants[name] = (start, end, worth)
        if worth and _name_score(name) >= max(0.5, _LEAST_SCORE - worth):
            found.add((start, end))
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then by kind.

    Named literals that a known format covers already are not repeated.
    """
    if not text:
        return []
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [("named", a, b) for a, b in _named_literals(text) if not any(s <= a and b <= e for _, s, e in spans)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str | None, mark: str) -> str | None:
    """The text with every stretch that spans cover replaced by ``mark``."""
    spans, parts, at = secret_spans(text), [], 0
    if not spans:
        return text
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, text_column: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the spans of every whole text; null and empty texts have none.

    A column named like ``into`` is replaced, and all others pass through.
    """

    @F.pandas_udf(SPANS)
    def spans(texts):
        import pandas as pd

        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t if isinstance(t, str) else None)] for t in texts], dtype=object)

    return docs.withColumn(into, spans(text_column))


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced; texts without one stay as they are."""

    @F.pandas_udf("string")
    def clean(texts):
        import pandas as pd

        return pd.Series([redacted(t if isinstance(t, str) else None, mark) for t in texts], dtype=object)

    return docs.withColumn(text_column, clean(text_column))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
