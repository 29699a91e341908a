"""Finding and masking credentials in texts.

All rules are compiled to one automaton that scans a text's bytes once and
marks where any rule can begin to match. Matches then follow from the marks:
per kind, the leftmost one is taken at its full length, and the search goes on
behind it. Spans count code points, with an exclusive end.

A null text is empty and has no secrets. Spans of different kinds may overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.automaton import Matcher, StartScanner, compile_rules
from staffwise.llm.columns import per_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``lead`` then ``body``, kept if the body has ``least`` characters.

    The longest lead must leave the whole body to be matched behind it. Where
    ``rest`` follows the body, it belongs to the secret too.
    """

    kind: str
    lead: str
    body: str
    least: int = 1
    rest: str = ""


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", "", r"[0-9a-f]{24,}", 24),
)
# What stands between the lines of a key: line ends, also written as escapes, and marks of quoting.
_GAP = r"""(?:[\x20\t\r\n"',>#*]|\\+[nrt])"""
_KEY_HEADER = r"(?:(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)"
# A key reaches to its END line. One that is cut off has its full lines and a shorter last one if that is padded.
KEY_LINES = (rf"(?:(?:{_GAP}|{_KEY_HEADER}|[A-Za-z0-9+/=])*-----END [A-Z ]*PRIVATE KEY-----"
             rf"|(?:{_GAP}+{_KEY_HEADER})*(?:{_GAP}+[A-Za-z0-9+/]{{24,}}=*)+(?:{_GAP}+[A-Za-z0-9+/]+=+)?)")
MORE_RULES = (
    Rule("private_key", "", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_LINES),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("host_token", "", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", "", r"xox[abprs]-[A-Za-z0-9-]+", 15),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """Finds the spans of all rules in one text."""

    def __init__(self, rules: tuple[Rule, ...], starts, parts):
        self.rules = rules
        self.starts = StartScanner(starts)
        self.parts = [(Matcher(lead) if lead else None, Matcher(body)) for lead, body in parts]

    def spans(self, data: bytes) -> list[dict]:
        found, free = [], [0] * len(self.rules)
        for at, bits in self.starts.starts(data):
            for r, rule in enumerate(self.rules):
                if bits >> r & 1 and at >= free[r]:
                    lead, body = self.parts[r]
                    begins = lead.end(data, at) if lead else at
                    free[r] = body.end(data, begins)
                    if free[r] - begins >= rule.least:
                        found.append((at, r, free[r]))
        found.sort()
        return _in_code_points(data, [(self.rules[r].kind, a, b) for a, r, b in found])


def _in_code_points(data: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Byte spans, ordered by start, as code-point spans. A secret is ASCII, so its length stays."""
    out, done, characters = [], 0, 0
    for kind, a, b in spans:
        characters += len(data[done:a].decode("utf-8", "replace"))
        done = a
        out.append({"kind": kind, "start": characters, "end": characters + b - a})
    return out


def _parts(rules: tuple[Rule, ...]) -> list[tuple]:
    """The automata of each rule's lead, if it has one, and of what follows."""
    return [(compile_rules([r.lead]) if r.lead else None, compile_rules([f"{r.body}(?:{r.rest})?" if r.rest else r.body])) for r in rules]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text: kind, start and end, ordered by start, then as the rules are listed."""
    starts = compile_rules([r.lead + r.body for r in rules], backwards=True, anywhere=True)
    parts = _parts(rules)
    return per_text(lambda: Scanner(rules, starts, parts).spans, SPANS, _ARROW_SPANS)(text)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its key and ``spans``. Other columns are not carried along."""
    return docs.select(F.col(key), secret_spans(F.col(text), rules).alias("spans"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; all columns and rows stay.

    Overlapping secrets are masked together. Texts without secrets, null ones
    included, are unchanged.
    """
    starts = compile_rules([r.lead + r.body for r in rules], backwards=True, anywhere=True)
    parts = _parts(rules)

    def make():
        scanner = Scanner(rules, starts, parts)

        def masked(data: bytes) -> str | None:
            spans = scanner.spans(data)
            if not spans:
                return None
            whole, pieces, done = data.decode("utf-8", "replace"), [], 0
            for s in spans:
                if s["start"] >= done:
                    pieces += [whole[done:s["start"]], mask]
                done = max(done, s["end"])
            return "".join(pieces) + whole[done:]

        return masked

    changed = per_text(make, "string", pa.string())(F.col(text))
    return docs.withColumn(text, F.coalesce(changed, F.col(text)))
