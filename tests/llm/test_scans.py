"""Operators that read each text once, against other implementations and held-out rows.
All texts, people and numbers are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from stridekit.llm.bpe import WordBpe, encode_texts
from stridekit.llm.contamination import contaminated
from stridekit.llm.languages import identify_languages
from stridekit.llm.licenses import NAMES, document_licenses, license_scan, read_notices
from stridekit.llm.personal_data import document_personal_data, find_personal_data, mask_personal_data
from stridekit.llm.toxicity import ToxicityModel, score_toxicity

ODD = [None, "", " ", "İstanbul ΣΑΣ ﬁ é 1½ don't 'S", "a<|endoftext|>b <|x", "\x1c\x85​　z", "日本語 text 🙂🙂", "x" * 5000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")


def test_tokens_match_the_public_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + ["The quick brown fox, 42 jumps!", "unbelievably re-parameterised"]
    for r in encode_texts(docs(spark, texts), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert [int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)] == ids
        assert (r.n_tokens, r.decoded) == (len(ids), library.decode(ids, skip_special_tokens=False))


def test_every_character_is_read_as_in_the_public_library():
    """In two planes every code point, assigned or not; in the others one of 61."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        codec = WordBpe(f.read())
    points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x110000, 61)]
    for i in range(0, len(points), 100):
        text = " ".join(f"a{c}A{c} {c}1" for c in map(chr, points[i : i + 100]))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text)[0] == b"".join(x.to_bytes(4, "little") for x in ids), hex(points[i])


def test_licences(spark):
    notice = "Permission is hereby granted, free of charge, to any person who obtains a copy of this software and associated documentation files"
    texts = ODD + ["See the MIT-License; the Apache License and the mit license.", "mit\nlicensed", notice]
    rows = {r.doc_id: r for r in license_scan(docs(spark, texts)).collect()}
    n = len(ODD)
    assert tuple(rows[n])[2:7] == (3, 2, 9, "apache,mit", "apache,mit")
    assert tuple(rows[n + 1])[2:7] == (0, None, None, "", "")
    assert (rows[n + 2].base_labels, rows[n + 2].labels) == ("", "mit") and 0.8 <= rows[n + 2].score < 1
    assert all(rows[i].n_base == 0 and rows[i].labels == "" for i in range(n))


def test_licence_names_match_a_plain_search(spark, tmp_path):
    rng = random.Random(8)
    words = "gnu general public license GNU General Public License apache Apache cc by BY mit MIT é x7".split()
    separators = [" ", "-", "\n", ", ", "_", "é "]
    texts = ODD + ["".join(rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for name, label in NAMES.items() for at in range(len(found)) if found[at : at + len(name.split())] == name.split()]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        assert tuple(rows[i])[1:6] == (len(found), len(starts), min(starts, default=None), max(starts, default=None), labels)
        assert set(rows[i].base_labels.split(",")) <= {*rows[i].labels.split(","), ""}


def test_every_paragraph_of_a_notice_is_found(spark):
    """Each stands between other words. Where licences share wording, only the closest one counts."""
    notices = read_notices()
    assert read_notices("[a]\nOne, two.\n\nThree\n[b]\n\nFour") == [("one two", "a"), ("three", "a"), ("four", "b")]
    texts = ["Some words before. " + words + " And some after it." for words, _ in notices]
    rows = {r.doc_id: r for r in license_scan(docs(spark, texts + ["the software is free and the license is here " * 50]), names={}).collect()}
    assert [rows[i].labels for i in range(len(notices))] == [label for _, label in notices]
    assert all(rows[i].score == 1 for i in range(len(notices))) and rows[len(notices)].labels == ""


def test_contamination_with_other_values(spark):
    item = "A train leaves the station at 9 and covers 120 km before it meets Robert who walked 7 km from the village"
    other = item.replace("120", "340").replace("Robert", "Selma").replace("7", "8")
    mixed = item.replace("before it meets", "in 120 minutes and then 55 minutes before it meets")
    texts = ODD + ["Notes. " + item + ". The end.", other, "A train leaves the station at noon and nobody walked", mixed]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {r.doc_id: r.changed for r in contaminated(docs(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert found.get(n) is False and found.get(n + 1) is True and n + 2 not in found
    assert all(i not in found for i in range(n))
    assert contaminated(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_contamination_in_any_case_and_wrapping(spark):
    """Copies of made-up items in other cases and lines, also with other names and numbers."""
    items = [
        "On the way home Robert gave 5 plums to Ahmed and then Ingrid sold 12 pears to Tomás while Yusuf and Émile ate 3 figs in March",
        "Der Weg über die große Straße führt nach 7 km an Łódź vorbei und endet später bei der alten Mühle",
        "Which Of These Old Rivers Flows Through The Most Countries Before It Meets The Sea",
    ]
    changes = [("Robert", "Selma"), ("12", "31"), ("Łódź", "Ávila"), ("Émile", "Óscar")]

    def changed(text):
        for old, new in changes:
            text = text.replace(old, new)
        return text

    wrap = lambda text: text.replace(" ", "\n")
    forms = [str, str.upper, str.title, str.lower, wrap, lambda t: wrap(t.upper())]
    copies = [(i, form(text)) for i, item in enumerate(items) for form in forms for text in (item, "Before. " + item + ". After.")]
    copies += [(i, form(changed(item))) for i, item in enumerate(items) for form in (str, str.upper, str.title, wrap)]
    other = "Many People Like To Read Long Lists Of Words That All Begin With Capitals And Say Nothing"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs(spark, [t for _, t in copies] + [other, other.upper()]), benchmark).collect()}
    assert found == {(n, i) for n, (i, _) in enumerate(copies)}


def test_contamination_where_equal_values_change_apart(spark):
    """Made-up items whose equal numbers become different ones, or the reverse."""
    apples = "Anna buys 3 apples and 3 pears at the market and asks how much fruit she carries home"
    sums = "A box holds 5 red and 7 green balls so tell how many balls there are"
    table = "Row 1 2 3 1 2 3 1 2 3 1 2 3 1 2 3 end"
    texts = [
        apples.replace("3 apples", "4 apples").replace("3 pears", "5 pears"),
        apples.replace("3 pears", "5 pears"),
        sums.replace("5", "6").replace("7", "6"),
        table.replace("1", "7"),
        "Row 4 9 8 6 5 4 7 7 2 8 3 9 6 1 5 end",
    ]
    benchmark = spark.createDataFrame(list(enumerate([apples, sums, table])), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in contaminated(docs(spark, texts), benchmark).collect()}
    assert found == {(0, 0, True), (1, 0, True), (2, 1, True), (3, 2, True)}


def test_contamination_by_short_items(spark):
    """Made-up items of one to four words are found as they stand, in any case, and not otherwise."""
    benchmark = spark.createDataFrame([(1, "Zanzibar?"), (2, "walk 5 km"), (3, "what is a quokka"), (4, "")], "item_id long, text string")
    texts = ["they saw ZANZIBAR", "they walk 5 km home", "they walk 6 km home", "What is\na quokka?", "what is a wombat", "5 km walk"]
    found = {(r.doc_id, r.item_id) for r in contaminated(docs(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 2), (3, 3)}


def test_contamination_with_tables_of_numbers(spark):
    """A question that holds some numbers is not compared with every place of a long table."""
    rng = random.Random(3)
    numbers = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    items = [f"item {i} asks which of {numbers(12)} is the largest when {' '.join(f'w{i}x{j}' for j in range(20))}" for i in range(60)]
    texts = [numbers(3000) for _ in range(30)] + [items[7]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs(spark, texts), benchmark).collect()] == [(30, 7)]


LUHN_VALID = "4111 1111 1111 1111"


def test_personal_data(spark, tmp_path):
    text = f"🙂 mail a.b@c.example.org or c@d, host 10.0.0.255 or 10.0.0.256, card {LUHN_VALID} or 4111 1111 1111 1112, call +1 (555) 010-9999."
    docs(spark, ODD + [text, text]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    places = [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", LUHN_VALID), ("phone", "+1 (555) 010-9999")]
    spans = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in places)
    assert rows[len(ODD)].spans == spans == rows[len(ODD) + 1].spans
    assert tuple(rows[0])[1:5] == (0, 0, 0, 0) and rows[0].spans == ""
    masked = {r.doc_id: r.text for r in mask_personal_data(docs(spark, ODD + [text])).collect()}
    assert [masked[i] for i in range(len(ODD))] == ODD
    expected = text
    for kind, value in places:
        expected = expected.replace(value, f"<{kind}>")
    assert masked[len(ODD)] == expected


def plain_spans(text):
    """Personal data by the patterns alone, read by Python's own expressions."""
    digits = lambda value: [int(c) for c in value if c in "0123456789"]
    luhn = lambda value: sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(v)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_patterns_match_a_plain_search(spark, tmp_path):
    """Made-up texts of pieces that can join to personal data."""
    rng = random.Random(9)
    pieces = [LUHN_VALID, "4111-1111", "10.0.0.255", "1.2", "300", "0010", "+1", "+49 (30) 12", "555", "a.b", "c-d", "é", "🙂", "x@y", *"@@..-- ()+%_7\n"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(500)]
    docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert tuple(rows[i])[1:5] == tuple(sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")), text
        assert rows[i].base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest(), text


def luhn_number(rng):
    """A made-up number that passes the Luhn check."""
    start = "4" + "".join(rng.choices("0123456789", k=14))
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(start))
    return start + str(-total % 10)


def test_contexts_find_identifiers_that_patterns_miss(spark, tmp_path):
    """Mistyped and incomplete identifiers are found where known ones stand, and only there."""
    rng = random.Random(2)
    known = [f"Write to u{i}@mail{i}.example.com today, my card: {luhn_number(rng)} or call +1 555 01{i} 9999." for i in range(10, 40)]
    wrong = str(int(luhn_number(rng)) ^ 1)
    missed = [f"write to u77@localhost today, card {wrong} or call 555 010-9999 now"]
    plain = [f"part {rng.randrange(10**7, 10**8)} of order {wrong[:-1]}, page {i}, call 12" for i in range(30)]
    docs(spark, known + missed + plain).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    places = [("email", "u77@localhost"), ("card", wrong), ("phone", "555 010-9999")]
    text, row = missed[0], rows[len(known)]
    assert (row.n_email, row.n_card, row.n_phone) == (0, 0, 0)
    assert row.spans == ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in places)
    assert all(rows[len(known) + 1 + i].spans == "" for i in range(len(plain)))


def test_contexts_with_many_unknown_identifiers(spark):
    """Made-up local numbers are found however many there are, over several steps; dates are not."""
    known = [f"call +1 555 01{i} 9999 or ring on +1 555 02{i} 9999" for i in range(10, 90)]
    local = [f"call 555 01{i} 77" for i in range(10, 30)] + ["room 555 0110 77"]
    steps = [f"{word} 555 {n}{i} 88" for n, pair in enumerate(["call dial", "dial fax", "fax pager", "pager desk"], 20) for word in pair.split() for i in range(10, 16)]
    dates = [f"on 2024-{m:02}-{d}" for m in range(1, 13) for d in range(10, 20)] + ["on 555 0199 66"]
    found = {r.doc_id: r.learned or [] for r in find_personal_data(docs(spark, known + local + steps + dates)).collect()}
    first = len(known) + len(local) + len(steps)
    assert all([s.kind for s in found[i]] == ["phone"] for i in range(len(known), first))
    assert not any(found[i] for i in range(first, first + len(dates)))


def test_contexts_of_several_words(spark):
    """In these made-up texts ``on`` stands before dates and numbers alike; the words around it tell them apart."""
    known = [f"ring on +1 555 01{i} 9999" for i in range(10, 30)] + [f"on +1 555 02{i} 9999 after" for i in range(10, 30)]
    dates = [f"born on 2024-{m:02}-{d} in" for m in range(1, 13) for d in range(10, 20)]
    asked = ["ring on 555 0110 77", "on 555 0111 77 after", "on 555 0112 77", "born on 555 0113 77 in"]
    found = {r.doc_id: r.learned or [] for r in find_personal_data(docs(spark, known + dates + asked)).collect()}
    first = len(known) + len(dates)
    assert [[s.kind for s in found[first + i]] for i in range(4)] == [["phone"], ["phone"], [], []]


def test_personal_data_in_long_runs(spark):
    """Runs of one sort of character neither end the task nor take quadratic time."""
    runs = ["1" * 200_000, "1 " * 100_000, "1." * 100_000 + "x", "a" * 300_000 + " @", "a@b" + ".c" * 100_000, "+" * 100_000 + "1"]
    assert mask_personal_data(docs(spark, runs)).count() == len(runs)
    found = {r.doc_id: r for r in find_personal_data(docs(spark, runs + ["a@b.c_d@e.f x@y..z 1.2.3.4.5.6.7.8"])).collect()}
    assert [s.value for s in found[len(runs)].email] == ["a@b.c", "_d@e.f"]
    assert [s.value for s in found[len(runs)].ip] == ["1.2.3.4", "5.6.7.8"]


def test_long_words_merge_like_short_ones(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = ["".join(rng.choices("etaoinshr", k=n)) for n in (399, 400, 401, 50_000)] + ["a" * 30_001, "é" * 500]
    for r in encode_texts(docs(spark, texts), path).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert [int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)] == ids


@pytest.fixture(scope="module")
def invented_languages():
    """Made-up languages: syllables that only one language has, some shared in a family."""
    rng = random.Random(4)
    parts = {"de": "ung sch ein", "en": "the ing ein", "fr": "eau que ion", "es": "cion que ado"}
    return [(lang, " ".join("".join(rng.choices(p.split(), k=rng.randint(1, 3))) for _ in range(40))) for lang, p in parts.items() for _ in range(40)]


def test_languages(spark, invented_languages):
    texts = [t for _, t in invented_languages] + ODD[:3] + ["123 ?!"]
    labels = spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(invented_languages) if i % 2], "doc_id long, lang string")
    rows = {r.doc_id: r for r in identify_languages(docs(spark, texts), labels).collect()}
    right = [rows[i].lang_pred == lang for i, (lang, _) in enumerate(invented_languages) if not i % 2]
    assert sum(right) >= 0.95 * len(right)
    assert all(rows[i].lang_pred == "und" for i in range(len(invented_languages), len(texts)))
    assert {r.lang_pred for r in identify_languages(docs(spark, texts), labels.limit(0)).collect()} == {"und"}


def test_toxicity(spark):
    """``vile`` and words beginning with ``grubb`` stand for toxic words."""
    rng = random.Random(6)
    words = [f"word{rng.randrange(300)}" for _ in range(300)]
    texts, toxic = [], []
    for i in range(800):
        text = rng.choices(words, k=rng.randint(3, 120))
        toxic.append(int(i % 3 == 0))
        if toxic[-1]:
            text[rng.randrange(len(text))] = rng.choice(["vile", f"grubb{rng.randrange(10**6)}"])
        texts.append(" ".join(text))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 4], "doc_id long, toxic int")
    rows = {r.doc_id: r.score for r in score_toxicity(docs(spark, texts + [None, ""]), labels).collect()}
    right = [(rows[i] >= 0.5) == bool(toxic[i]) for i in range(0, 800, 4)]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= s <= 1 for s in rows.values()) and len(rows) == 802
    assert {r.score for r in score_toxicity(docs(spark, texts[:3]), labels.limit(0)).collect()} == {0.0}


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    """Fitting takes much memory, which the driver must not need."""

    def here(*_):
        raise AssertionError("fitted on the driver")

    monkeypatch.setattr(ToxicityModel, "__init__", here)
    texts = ["a kind word" if i % 3 else "a vile word" for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    rows = score_toxicity(docs(spark, texts), labels).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows) and len(rows) == 60
