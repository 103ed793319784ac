"""Finding personal data in texts by expanding anchors."""

from __future__ import annotations

import re
from functools import cache
from hashlib import sha256

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.texts import documents

KINDS = ["email", "ip", "card", "phone", "url", "account"]
# words that announce an account or identity number
CUES = ["account", "acct", "iban", "passport", "ssn", "tax id", "customer no", "customer id", "user id", "member id"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOWER = {c: c + 32 for c in range(65, 91)}  # A-Z only
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
REST_OF_URL = re.compile(r"[^\s<>\"'`|\\^{}]*[^\s<>\"'`|\\^{}.,;:!?)\]]")
ACCOUNT = re.compile(r"(?:\x20?(?:number|no|nr|#))?[.:=#\x20]{1,3}([A-Za-z0-9](?:[\x20-]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")


@cache
def anchors() -> ahocorasick.Automaton:
    """At-signs, plus signs, digits, schemes and cue words, with the parser that each calls."""
    found = ahocorasick.Automaton()
    for anchor, parser in [("@", "email"), ("+", "phone"), ("://", "url"), *((d, "digit") for d in "0123456789")]:
        found.add_word(anchor, parser)
    for cue in CUES:
        found.add_word(cue, "account")
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def is_account(value: str) -> bool:
    """An IBAN with right check digits, or a code of which at least four characters, and half, are digits."""
    plain = re.sub(r"[\x20-]", "", value).upper()
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain):
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return sum(c.isdigit() for c in plain) >= max(4, len(plain) / 2)


def spans(text: str) -> list[tuple[int, int, str]]:
    """Personal data of one text as (start, end, kind), in order; ends are exclusive.

    An automaton finds the anchors in one pass over the text.  At each anchor a
    parser expands to the boundaries around it and checks what it found.  Spans
    of one kind do not overlap; a candidate that fails its check is passed over whole.
    """
    out: list[tuple[int, int, str]] = []
    free = dict.fromkeys([*KINDS, "run"], 0)  # where the next span of a kind may start
    later = []
    for last, parser in anchors().iter(text.translate(LOWER)):  # same length, so places hold in the text itself
        if parser == "digit":
            if last >= free["card"] and (m := CARD.match(text, last)):
                free["card"] = m.end()
                digits = re.sub(r"[\x20-]", "", m[0])
                if 14 <= len(digits) <= 19 and luhn(digits):
                    out.append((last, m.end(), "card"))
            if last >= free["ip"]:
                if m := IP.match(text, last):
                    free["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                        out.append((last, m.end(), "ip"))
                else:  # no later digit of this run can do better
                    free["ip"] = DIGITS.match(text, last).end()
        elif parser == "email":
            start = last
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                free["email"] = m.end()
                out.append((start, m.end(), "email"))
        elif parser == "phone":
            if last >= free["phone"] and (m := PHONE.match(text, last)):
                free["phone"] = m.end()
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    out.append((last, m.end(), "phone"))
        else:
            later.append((last, parser))
    taken = sorted((s, e) for s, e, _ in out)
    at = 0
    for last, parser in later:
        if parser == "url" and last - 2 >= free["url"]:
            scheme = SCHEME.search(text, max(free["url"], last - 34), last - 2)
            rest = REST_OF_URL.match(text, last + 1)
            if scheme and rest and re.match(r"[^/?#]*[A-Za-z0-9]", rest[0]):
                free["url"] = rest.end()
                out.append((scheme.start(), rest.end(), "url"))
        elif parser == "account" and last >= free["account"] and (m := ACCOUNT.match(text, last + 1)):
            while at < len(taken) and taken[at][1] <= m.start(1):
                at += 1
            if is_account(m[1]) and not (at < len(taken) and taken[at][0] < m.end(1)):
                free["account"] = m.end()
                out.append((m.start(1), m.end(1), "account"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document.

    ``spans`` lists all of it as ``kind:start:end``, comma-joined, in code
    points.  E-mail addresses, IPv4 addresses, card and phone numbers are
    counted and, as the base spans, summed up in ``base_sha256``; web addresses
    and account numbers after a cue word come on top.  Null texts are empty and
    hold nothing; repeated rows are reported each.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = spans(t or "")
            base = [s for s in found if s[2] in KINDS[:4]]
            said = [",".join(f"{k}:{a}:{b}" for a, b, k in some) for some in (base, found)]
            rows.append([*(sum(s[2] == k for s in base) for k in KINDS[:4]), sha256(said[0].encode()).hexdigest(), said[1]])
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), find(F.col(text)).alias("found")).select("doc_id", "found.*")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the corpus."""
    return personal_data(documents(spark, data_dir))
