"""The regex-based line reader against a direct, field-by-field implementation of the rules."""

import random
import re

from stridekit.functions.categories import CATEGORY_WORDS
from stridekit.plans.cleaning import with_line_fields
from tests.helpers import raw_lines

_WS = "".join(chr(c) for c in range(0x21))
_S = r"[^ \t\n\x0b\f\r]"
_TIME = re.compile(r"[0-9]{1,2}(?:" + _S + r"[0-9]{2}" + _S + r"[0-9]{2}" + _S + r"?|" + _S + r"[0-9]{2}" + _S + _S + r"[0-9]{2}" + _S + r"|" + _S + _S + r"[0-9]{2}" + _S + r"[0-9]{2})")
_SHORT = re.compile(r"[0-9]{2}(?:" + _S + r"[0-9]{2}" + _S + r"?|" + _S + _S + r"[0-9]{2}" + _S + r")")


def java_split(text):
    parts = text.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def normalize(tok):
    t = re.sub(r"[^0-9]", ":", tok)
    if len(t) > 1 and t.endswith(":"):
        t = t[:-1]
    t = t.replace("::", ":")
    parts = t.split(":")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) == 1:
        return "00:" + parts[0] + ":00"
    if len(parts) == 2:
        return "00:" + t
    if len(parts) == 3 and len(parts[0]) == 1:
        return "0" + t
    return t


def expected_fields(line, short_times=False):
    """rank, name, category, time, club read field by field."""
    f = java_split(line)
    rank = f[0] if f else ""
    if len(f) <= 1:
        return (rank, "", "", "", "")
    if re.search(" [^ ]", f[1]):
        name, rest = f[1].upper(), f[2:]
    else:
        name, rest = f[1].upper() + " " + (f[2].upper() if len(f) > 2 else ""), f[3:]
    cat = tok = club = None
    for x in rest:
        if x == "":
            continue
        t = x.strip(_WS)
        if any(w in t.upper() for w in CATEGORY_WORDS):
            cat = t.upper()
        elif _TIME.fullmatch(t) or (short_times and _SHORT.fullmatch(t)):
            tok = t
        else:
            club = t.upper()
    return (rank, name, cat or "", normalize(tok) if tok else "", club or "")


def random_line(rng):
    # Made-up result fields in many notations, with blanks, tabs and empty fields.
    def time():
        h, m, s = rng.randint(0, 12), rng.randint(0, 59), rng.randint(0, 59)
        shapes = [f"{h}:{m:02d}:{s:02d}", f"{h:02d}:{m:02d}:{s:02d}", f"{h}h{m:02d}m{s:02d}s", f"{h}h{m:02d}mn{s:02d}s",
                  f"{h}'{m:02d}'{s:02d}", f"{m:02d}:{s:02d}", f"{m:02d}'{s:02d}\"", f"{h}:{m:02d}:{s:02d}.{rng.randint(0, 9)}",
                  f"{h}hr{m:02d}:{s:02d}", "12/05/1985", str(rng.randint(1000000, 9999999)), "Abandon"]
        return rng.choice(shapes)

    def category():
        w = rng.choice(CATEGORY_WORDS + ("SEM", "V1M", "M40"))
        return rng.choice([w, w.lower(), "M " + w, w + " F", w.title() + " 2", w + "S", "Club des " + w.lower()])

    def club():
        return rng.choice(["AC Nord", "us sud", "Stade Lac", "14.2", "", " ", "\t", "Les Foulées", "X;"[:1]])

    name = rng.choice([["Dupont Jean"], ["Martin", "Lou"], [" Brun"], ["", ""], ["Solo"], ["Lé Gall", "Anne"]])
    rest = [rng.choice([time, category, club])() for _ in range(rng.randint(0, 5))]
    pad = rng.choice(["", " ", "\t", " \t"])
    rest = [pad + x + pad if rng.random() < 0.3 else x for x in rest]
    fields = [str(rng.randint(1, 999))] + name + rest + [""] * rng.randint(0, 2)
    return ";".join(fields)


def test_random_lines_match_field_by_field_rules(spark):
    rng = random.Random(20240611)
    lines = [random_line(rng) for _ in range(3000)] + ["", ";;;", "x", "x;", "1;A B", "1;A;B;;;"]
    df = raw_lines(spark, [("16paris10.csv", x) for x in lines])
    for short in (False, True):
        got = {}
        for r in with_line_fields(df, short_times=short).select("line", "rank_raw", "name", "category_raw", "time", "club").collect():
            got.setdefault(r["line"], set()).add(tuple(r)[1:])
        for line in lines:
            assert got[line] == {expected_fields(line, short)}, line
